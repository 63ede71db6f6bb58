-- uses: ledger balances
SELECT invoice_id, company_name AS customer_name, email, invoice_number, invoice_date, due_date,
       overdue_days, remaining_amount, DATE '2026-07-30' AS pay_by_date
FROM open_items
WHERE side = 'AR' AND overdue_days > 0
