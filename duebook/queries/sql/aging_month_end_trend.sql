-- uses: ledger history
SELECT side, month_end, aging_bucket, count(*) AS open_invoices,
       count(DISTINCT partner_id) AS partner_count, sum(remaining_amount) AS open_amount
FROM open_at_month_ends
GROUP BY ALL
