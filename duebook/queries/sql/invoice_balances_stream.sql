-- uses: ledger settlements
SELECT i.invoice_id, customer_id, count(payment_id) AS payment_count,
       coalesce(sum(amount_paid), 0) AS paid_amount, total_amount - paid_amount AS remaining_amount,
       (SELECT min(payment_date) FROM paid_so_far s
        WHERE s.side = 'AR' AND s.invoice_id = i.invoice_id AND paid >= total_amount) AS settled_on
FROM ar_invoices i LEFT JOIN ar_payments p ON p.invoice_id = i.invoice_id AND NOT p.is_deleted
WHERE NOT i.is_deleted
GROUP BY i.invoice_id, customer_id, total_amount
