-- uses: ledger history
SELECT side, day AS report_day, count(invoice_id) AS open_invoices,
       coalesce(sum(remaining_amount), 0) AS open_amount,
       count(*) FILTER (due_date < day) AS overdue_invoices,
       sum(if(due_date < day, remaining_amount, 0)) AS overdue_amount
FROM sides JOIN days ON true
LEFT JOIN (SELECT * FROM standing WHERE remaining_amount > 0) USING (side, day)
GROUP BY side, day
