-- uses: ledger balances
SELECT side, partner_id, company_name AS partner_name, count(*) AS open_invoices,
       sum(if(overdue_days = 0, remaining_amount, 0)) AS current_amount,
       sum(if(overdue_days BETWEEN 1 AND 30, remaining_amount, 0)) AS days_1_30,
       sum(if(overdue_days BETWEEN 31 AND 60, remaining_amount, 0)) AS days_31_60,
       sum(if(overdue_days BETWEEN 61 AND 90, remaining_amount, 0)) AS days_61_90,
       sum(if(overdue_days > 90, remaining_amount, 0)) AS days_over_90,
       sum(remaining_amount) AS open_amount
FROM open_items
GROUP BY ALL
