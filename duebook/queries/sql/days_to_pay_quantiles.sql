-- uses: ledger settlements
, ordered AS (
    SELECT side, coalesce(month, 'ALL') AS invoice_month, count(*) AS n,
           list(settled_on - invoice_date ORDER BY settled_on - invoice_date) AS days
    FROM (SELECT *, strftime(invoice_date, '%Y-%m') AS month FROM settled)
    GROUP BY side, ROLLUP (month)
)
SELECT side, invoice_month, n AS settled_invoices, days[(n * 50 + 99) // 100] AS p50,
       days[(n * 90 + 99) // 100] AS p90, days[(n * 99 + 99) // 100] AS p99
FROM ordered
