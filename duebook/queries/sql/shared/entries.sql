entries AS (
    SELECT side, partner_id, 'INVOICE' AS entry_type, invoice_id AS entry_id,
           invoice_number AS document_number, invoice_date AS entry_date,
           total_amount AS signed_amount, NULL::VARCHAR AS payment_method, created_at
    FROM invoices
    UNION ALL
    SELECT side, partner_id, 'PAYMENT', payment_id, payment_number, payment_date, -amount_paid,
           payment_method, created_at
    FROM payments
)
