-- uses: ledger
, followed AS (
    SELECT invoice_id, total_amount, date_trunc('month', invoice_date)::DATE AS cohort_month,
           unnest(generate_series(0, date_diff('month', invoice_date, DATE '2026-06-30')))
               AS months_since
    FROM invoices
    WHERE side = 'AR' AND invoice_date <= DATE '2026-06-30'
)
SELECT cohort_month, months_since, sum(total_amount) AS invoiced,
       sum(least(total_amount, paid)) AS collected, collected / nullif(invoiced, 0)
           AS collected_share
FROM followed f,
     LATERAL (SELECT coalesce(sum(amount_paid), 0) AS paid FROM payments p
              WHERE side = 'AR' AND p.invoice_id = f.invoice_id
                AND payment_date < cohort_month + to_months(months_since::INT + 1))
GROUP BY cohort_month, months_since
