-- Every invoice with its payments of any date, aged on the run day.
balances AS (
    SELECT i.*, coalesce(paid, 0)::DECIMAL(18, 2) AS paid_amount,
           (total_amount - paid_amount)::DECIMAL(18, 2) AS remaining_amount,
           if(remaining_amount > 0, greatest(DATE '2026-07-27' - due_date, 0), 0) AS overdue_days,
           if(remaining_amount > 0, b.aging_bucket, 'Paid') AS aging_bucket
    FROM invoices i
    LEFT JOIN (SELECT side, invoice_id, sum(amount_paid) AS paid FROM payments GROUP BY ALL)
         USING (side, invoice_id)
    JOIN buckets b ON DATE '2026-07-27' - due_date BETWEEN from_days AND to_days
),
open_items AS (SELECT * FROM balances WHERE remaining_amount > 0),
accounts AS (
    SELECT p.*, coalesce(o.open_amount, 0)::DECIMAL(28, 2) AS open_amount
    FROM partners p
    LEFT JOIN (SELECT side, partner_id, sum(remaining_amount) AS open_amount
               FROM open_items GROUP BY ALL) o USING (side, partner_id)
),
queue AS (
    SELECT *, sum(remaining_amount) OVER oldest_first - remaining_amount AS amount_ahead,
           row_number() OVER oldest_first AS queue_no
    FROM open_items
    WINDOW oldest_first AS (PARTITION BY side, partner_id ORDER BY invoice_date, invoice_id)
)
