-- uses: ledger balances
SELECT invoice_id, invoice_number, partner_code AS supplier_code, company_name AS supplier_name,
       due_date, due_date - DATE '2026-07-27' AS days_until_due, remaining_amount
FROM open_items
WHERE side = 'AP' AND days_until_due BETWEEN 0 AND 5
