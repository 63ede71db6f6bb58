-- uses: ledger history
SELECT invoice_id, partner_code AS customer_code, company_name AS customer_name, invoice_number,
       invoice_date, due_date, total_amount AS invoice_amount, paid_amount, remaining_amount,
       overdue_days, aging_bucket,
       row_number() OVER (PARTITION BY partner_id
                          ORDER BY invoice_date, invoice_number, invoice_id) AS line_no
FROM standing
WHERE side = 'AR' AND day = DATE '2026-07-27' AND upper(rtrim(partner_code, ' ')) = 'KH-00000001'
