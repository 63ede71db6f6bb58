-- Every invoice on every day since it was issued, with the payments dated by then.
days AS (
    SELECT unnest(generate_series(DATE '2024-07-01', DATE '2026-07-27', INTERVAL 1 DAY))::DATE
        AS day
),
month_ends AS (SELECT day AS month_end FROM days WHERE day = last_day(day)),
standing AS NOT MATERIALIZED (
    SELECT day, i.*, coalesce(paid, 0)::DECIMAL(18, 2) AS paid_amount,
           (total_amount - paid_amount)::DECIMAL(18, 2) AS remaining_amount,
           if(remaining_amount > 0, greatest(day - due_date, 0), 0) AS overdue_days,
           if(remaining_amount > 0, b.aging_bucket, 'Paid') AS aging_bucket
    FROM days
    JOIN invoices i ON invoice_date <= day
    JOIN buckets b ON day - due_date BETWEEN from_days AND to_days,
    LATERAL (SELECT sum(amount_paid) AS paid FROM payments p
             WHERE p.side = i.side AND p.invoice_id = i.invoice_id AND payment_date <= day)
),
open_at_month_ends AS (
    SELECT day AS month_end, * FROM standing WHERE day = last_day(day) AND remaining_amount > 0
),
moves AS (
    SELECT a.month_end, a.aging_bucket AS from_bucket, coalesce(b.aging_bucket, 'Paid')
        AS to_bucket,
           a.remaining_amount
    FROM open_at_month_ends a
    LEFT JOIN open_at_month_ends b
           ON b.side = a.side AND b.invoice_id = a.invoice_id
             AND b.month_end = last_day(a.month_end + 1)
    WHERE a.side = 'AR' AND a.month_end <= DATE '2026-05-31'
)
