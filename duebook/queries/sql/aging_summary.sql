-- uses: ledger balances
SELECT s.side, b.aging_bucket, count(invoice_id) AS open_invoices,
       count(DISTINCT partner_id) AS partner_count,
       coalesce(sum(remaining_amount), 0) AS open_amount,
       coalesce(sum(remaining_amount), 0)
       / (SELECT sum(remaining_amount) FROM open_items t WHERE t.side = s.side) AS amount_share
FROM sides s
JOIN (SELECT aging_bucket FROM buckets UNION ALL SELECT 'ALL') b ON true
LEFT JOIN open_items o ON o.side = s.side AND b.aging_bucket IN (o.aging_bucket, 'ALL')
GROUP BY s.side, b.aging_bucket
