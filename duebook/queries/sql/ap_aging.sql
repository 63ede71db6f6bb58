-- uses: ledger balances
SELECT invoice_id, invoice_number, partner_id AS supplier_id, partner_code AS supplier_code,
       company_name AS supplier_name, invoice_date, due_date, total_amount AS invoice_amount,
       paid_amount, remaining_amount, overdue_days, aging_bucket, status, is_deleted
FROM balances
WHERE side = 'AP'
