-- uses: ledger
, overdue_days AS (
    SELECT invoice_id, partner_id, total_amount,
           unnest(generate_series(greatest(invoice_date, due_date + 1), DATE '2026-07-27',
                                  INTERVAL 1 DAY))::DATE AS day
    FROM invoices
    WHERE side = 'AR'
)
SELECT invoice_id, partner_id AS customer_id, count(*) AS days_charged,
       (((sum(total_amount - paid) * 100)::HUGEINT + 1825) // 3650)::BIGINT * 0.01
           AS interest_amount,
       max(day) = DATE '2026-07-27' AS is_accruing
FROM overdue_days o,
     LATERAL (SELECT coalesce(sum(amount_paid), 0) AS paid FROM payments p
              WHERE side = 'AR' AND p.invoice_id = o.invoice_id AND payment_date <= day)
WHERE total_amount > paid
GROUP BY invoice_id, partner_id
