-- uses: ledger history
SELECT invoice_id, partner_code AS supplier_code, company_name AS supplier_name, invoice_number,
       invoice_date, due_date, total_amount AS invoice_amount, paid_amount, remaining_amount,
       overdue_days, aging_bucket,
       row_number() OVER (PARTITION BY partner_id
                          ORDER BY invoice_date, invoice_number, invoice_id) AS line_no
FROM standing
WHERE side = 'AP' AND day = DATE '2026-03-31'
