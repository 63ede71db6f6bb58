-- uses: ledger settlements
SELECT side, partner_id, count(*) AS settled_invoices,
       count(*) FILTER (settled_on > due_date) AS late_invoices,
       avg(settled_on - invoice_date) AS mean_days_to_settle,
       median(greatest(settled_on - due_date, 0)) AS median_days_late,
       max(greatest(settled_on - due_date, 0)) AS max_days_late
FROM settled
GROUP BY ALL
