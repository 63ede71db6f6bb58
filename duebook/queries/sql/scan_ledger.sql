-- uses: ledger
SELECT 'ar_customers' AS table_name, count(*) AS row_count, NULL::DECIMAL(28, 2) AS amount_sum
FROM ar_customers
UNION ALL SELECT 'ap_suppliers', count(*), NULL FROM ap_suppliers
UNION ALL SELECT 'ar_invoices', count(*), coalesce(sum(total_amount), 0) FROM ar_invoices
UNION ALL SELECT 'ap_invoices', count(*), coalesce(sum(total_amount), 0) FROM ap_invoices
UNION ALL SELECT 'ar_payments', count(*), coalesce(sum(amount_paid), 0) FROM ar_payments
UNION ALL SELECT 'ap_payments', count(*), coalesce(sum(amount_paid), 0) FROM ap_payments
