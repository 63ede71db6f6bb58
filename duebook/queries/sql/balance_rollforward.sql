-- uses: ledger entries
, dated AS (
    SELECT *, date_trunc('month', entry_date)::DATE AS month_start
    FROM entries
    WHERE entry_date <= DATE '2026-07-27'
),
months AS (
    SELECT side, partner_id,
           unnest(generate_series(min(month_start), DATE '2026-07-01', INTERVAL 1 MONTH))::DATE
               AS month_start
    FROM dated
    GROUP BY side, partner_id
),
movements AS (
    SELECT side, partner_id, month_start,
           sum(if(entry_type = 'INVOICE', signed_amount, 0)) AS invoiced,
           sum(if(payment_method <> 'Netting', -signed_amount, 0)) AS paid,
           sum(if(payment_method = 'Netting', -signed_amount, 0)) AS netted
    FROM months LEFT JOIN dated USING (side, partner_id, month_start)
    GROUP BY ALL
)
SELECT side, partner_id, month_start,
       sum(invoiced - paid - netted) OVER by_month - (invoiced - paid - netted) AS opening_balance,
       invoiced, paid, netted, sum(invoiced - paid - netted) OVER by_month AS closing_balance
FROM movements
WINDOW by_month AS (PARTITION BY side, partner_id ORDER BY month_start)
