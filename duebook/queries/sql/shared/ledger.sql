-- Both sides together, every row.
all_partners AS (
    SELECT 'AR' AS side, * RENAME (customer_id AS partner_id, customer_code AS partner_code)
    FROM ar_customers
    UNION ALL BY NAME
    SELECT 'AP' AS side, * RENAME (supplier_id AS partner_id, supplier_code AS partner_code)
    FROM ap_suppliers
),
all_invoices AS (
    SELECT 'AR' AS side, * RENAME (customer_id AS partner_id) FROM ar_invoices
    UNION ALL
    SELECT 'AP', * FROM ap_invoices
),
all_payments AS (
    SELECT 'AR' AS side, * FROM ar_payments UNION ALL SELECT 'AP', * FROM ap_payments
),
-- The rows that count: not deleted, and with a parent that counts.
partners AS (
    SELECT *, nullif(upper(rtrim(tax_code, ' ')), '') AS company
    FROM all_partners
    WHERE NOT is_deleted
),
invoices AS (
    SELECT i.*, p.partner_code, p.company_name, p.email, p.credit_limit
    FROM all_invoices i JOIN partners p USING (side, partner_id)
    WHERE NOT i.is_deleted
),
payments AS (
    SELECT p.*, i.partner_id
    FROM all_payments p JOIN invoices i USING (side, invoice_id)
    WHERE NOT p.is_deleted
),
sides(side) AS (VALUES ('AR'), ('AP')),
buckets(aging_bucket, from_days, to_days) AS (
    VALUES ('Current', -9999999, 0), ('1-30 Days', 1, 30), ('31-60 Days', 31, 60),
           ('61-90 Days', 61, 90), ('90+ Days', 91, 9999999)
)
