-- uses: ledger balances
SELECT side, invoice_id, invoice_number, company_name AS partner_name, remaining_amount,
       overdue_days, aging_bucket
FROM balances
