-- uses: ledger
, bills AS (
    SELECT *, (side, invoice_id) IN (SELECT side, invoice_id FROM payments) AS has_payment
    FROM invoices
)
SELECT side, b.invoice_id, partner_id, total_amount, c.invoice_id AS original_invoice_id,
       count(*) OVER (PARTITION BY side, b.invoice_id) AS candidate_count,
       b.invoice_date - c.invoice_date AS days_apart,
       coalesce(b.description = c.description AND b.description <> '', false) AS same_description,
       b.has_payment AND c.has_payment AS both_paid
FROM bills b JOIN bills c USING (side, partner_id, total_amount)
WHERE days_apart BETWEEN 1 AND 7 OR (days_apart = 0 AND c.invoice_id < b.invoice_id)
QUALIFY row_number() OVER (PARTITION BY side, b.invoice_id
                           ORDER BY c.invoice_date, c.invoice_id) = 1
