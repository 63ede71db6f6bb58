-- uses: ledger history
, figures AS (
    SELECT side, month_end, coalesce(sum(remaining_amount), 0) AS open_amount,
           sum(remaining_amount::DOUBLE * overdue_days) AS overdue_weight
    FROM sides JOIN month_ends ON true
    LEFT JOIN open_at_month_ends USING (side, month_end)
    GROUP BY ALL
)
SELECT side, month_end, open_amount, invoiced AS invoiced_90_days,
       90 * open_amount / nullif(invoiced, 0) AS days_outstanding,
       overdue_weight / open_amount AS mean_days_overdue
FROM figures f,
     LATERAL (SELECT coalesce(sum(total_amount), 0) AS invoiced FROM invoices i
              WHERE i.side = f.side AND month_end - invoice_date BETWEEN 0 AND 89)
