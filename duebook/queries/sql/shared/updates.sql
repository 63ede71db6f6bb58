ledger_rows AS (
    SELECT if(side = 'AR', 'ar_customers', 'ap_suppliers') AS table_name, 'partner' AS kind,
           partner_id AS row_id, partner_code AS row_key, company_name, email, credit_limit,
           is_deleted
    FROM all_partners
    UNION ALL BY NAME
    SELECT lower(side) || '_invoices' AS table_name, 'invoice' AS kind, invoice_id AS row_id,
           invoice_number AS row_key, invoice_date, due_date, status, is_deleted
    FROM all_invoices
    UNION ALL BY NAME
    SELECT lower(side) || '_payments' AS table_name, 'payment' AS kind, payment_id AS row_id,
           payment_number AS row_key, amount_paid, is_deleted
    FROM all_payments
),
targeted AS (
    SELECT DISTINCT r.*, update_id, changed_at, new_is_deleted,
           if(kind = 'partner', u.new_company_name, NULL) AS new_company_name,
           if(kind = 'partner', u.new_email, NULL) AS new_email,
           if(r.table_name = 'ar_customers', u.new_credit_limit, NULL) AS new_credit_limit,
           if(kind = 'invoice', u.new_due_date, NULL) AS new_due_date,
           if(kind = 'invoice', u.new_status, NULL) AS new_status,
           if(kind = 'payment', u.new_amount_paid, NULL) AS new_amount_paid
    FROM ledger_updates u
    JOIN ledger_rows r
      ON r.table_name = u.table_name AND upper(rtrim(r.row_key, ' ')) = upper(rtrim(u.row_key, ' '))
),
applied AS (
    SELECT * FROM targeted
    WHERE (length(new_company_name) > 150 OR length(new_email) > 100 OR new_credit_limit < 0
           OR new_due_date < invoice_date OR new_amount_paid <= 0
           OR new_status NOT IN ('Unpaid', 'Partially Paid', 'Paid')) IS NOT TRUE
),
last_values AS (
    SELECT table_name, row_id, count(*) AS updates_applied,
           any_value(COLUMNS('^new_') ORDER BY changed_at DESC, update_id DESC)
    FROM applied
    GROUP BY table_name, row_id
),
updated AS (
    SELECT table_name, row_id, updates_applied,
           coalesce(new_company_name, company_name) AS company_name,
           coalesce(new_email, email) AS email,
           coalesce(new_credit_limit, credit_limit) AS credit_limit,
           coalesce(new_due_date, due_date) AS due_date,
           coalesce(new_status, status) AS status,
           coalesce(new_amount_paid, amount_paid) AS amount_paid,
           coalesce(new_is_deleted, is_deleted) AS is_deleted
    FROM last_values JOIN ledger_rows USING (table_name, row_id)
)
