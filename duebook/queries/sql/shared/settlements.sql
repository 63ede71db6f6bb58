paid_so_far AS (
    SELECT side, invoice_id, payment_date,
           sum(amount_paid) OVER (PARTITION BY side, invoice_id ORDER BY payment_date) AS paid
    FROM all_payments
    WHERE NOT is_deleted
),
settled AS (
    SELECT side, partner_id, invoice_id, invoice_date, due_date, min(payment_date) AS settled_on
    FROM invoices JOIN paid_so_far USING (side, invoice_id)
    WHERE paid >= total_amount AND payment_date <= DATE '2026-07-27'
    GROUP BY ALL
)
