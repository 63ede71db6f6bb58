-- uses: load
SELECT 'load_invoices' AS source_table, line_id, side, 'partner_id' AS column_name,
       partner_id AS missing_id
FROM load_invoices ANTI JOIN load_partners USING (side, partner_id)
WHERE partner_id IS NOT NULL
UNION ALL
SELECT 'load_payments', line_id, side, 'invoice_id', invoice_id
FROM load_payments ANTI JOIN load_invoices USING (side, invoice_id)
WHERE invoice_id IS NOT NULL
