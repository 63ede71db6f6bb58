supplied AS (
    SELECT 'load_partners' AS source_table, partner_id AS own_id, partner_code AS own_key,
           * REPLACE (if(side = 'AR', credit_limit, NULL) AS credit_limit)
    FROM load_partners
    UNION ALL BY NAME
    SELECT 'load_invoices' AS source_table, invoice_id AS own_id, invoice_number AS own_key, *
    FROM load_invoices
    UNION ALL BY NAME
    SELECT 'load_payments' AS source_table, payment_id AS own_id, payment_number AS own_key, *
    FROM load_payments
),
lines AS (
    SELECT * REPLACE (
        coalesce(credit_limit, if(source_table = 'load_partners' AND side = 'AR'
                                  AND 'credit_limit' IN omitted_columns, 0, NULL)) AS credit_limit,
        coalesce(tax_amount, if(source_table = 'load_invoices'
                                AND 'tax_amount' IN omitted_columns, 0, NULL)) AS tax_amount,
        coalesce(status, if(source_table = 'load_invoices'
                            AND 'status' IN omitted_columns, 'Unpaid', NULL)) AS status,
        coalesce(payment_method,
                 if(source_table = 'load_payments' AND 'payment_method' IN omitted_columns,
                    'Bank Transfer', NULL)) AS payment_method,
        coalesce(is_deleted, if('is_deleted' IN omitted_columns, false, NULL)) AS is_deleted)
    FROM supplied
),
cells AS (
    FROM (SELECT source_table, line_id, side,
                 COLUMNS(* EXCLUDE (source_table, line_id, side, own_id, own_key,
                                    omitted_columns))::VARCHAR
          FROM lines)
    UNPIVOT INCLUDE NULLS (
        text FOR column_name IN (COLUMNS(* EXCLUDE (source_table, line_id, side))))
),
missing_values AS (
    SELECT source_table, line_id, column_name, side
    FROM cells
    WHERE text IS NULL AND CASE source_table
        WHEN 'load_partners'
        THEN column_name IN ('partner_id', 'partner_code', 'company_name', 'is_deleted')
             OR (column_name = 'credit_limit' AND side = 'AR')
        WHEN 'load_invoices'
        THEN column_name IN ('invoice_id', 'invoice_number', 'partner_id', 'invoice_date',
                             'due_date', 'amount', 'tax_amount', 'total_amount', 'status',
                             'is_deleted')
        ELSE column_name IN ('payment_id', 'payment_number', 'invoice_id', 'payment_date',
                             'amount_paid', 'payment_method', 'is_deleted') END
),
widths(column_name, max_length) AS (
    VALUES ('partner_code', 50), ('company_name', 150), ('contact_name', 100), ('email', 100),
           ('phone', 20), ('address', 250), ('tax_code', 20), ('invoice_number', 50),
           ('description', 250), ('status', 20), ('payment_number', 50), ('payment_method', 50),
           ('reference_number', 100)
),
long_texts AS (
    SELECT source_table, line_id, column_name, max_length::BIGINT AS max_length,
           length(text) AS actual_length
    FROM cells JOIN widths USING (column_name)
    WHERE length(text) > max_length
),
bad_values AS (
    SELECT source_table, line_id, column_name, rule_name, found_value
    FROM lines, LATERAL (
        VALUES ('amount', 'RANGE', amount::VARCHAR, amount <= 0),
               ('total_amount', 'RANGE', total_amount::VARCHAR, total_amount <= 0),
               ('amount_paid', 'RANGE', amount_paid::VARCHAR, amount_paid <= 0),
               ('tax_amount', 'RANGE', tax_amount::VARCHAR, tax_amount < 0),
               ('credit_limit', 'RANGE', credit_limit::VARCHAR, credit_limit < 0),
               ('side', 'ALLOWED_VALUE', side, side NOT IN ('AR', 'AP')),
               ('status', 'ALLOWED_VALUE', status,
                status NOT IN ('Unpaid', 'Partially Paid', 'Paid')),
               ('payment_method', 'ALLOWED_VALUE', payment_method,
                payment_method NOT IN ('Bank Transfer', 'Cash', 'Credit Card', 'Netting')),
               ('due_date', 'DATE_ORDER', due_date::VARCHAR, due_date < invoice_date)
    ) AS rules(column_name, rule_name, found_value, broken)
    WHERE broken
)
