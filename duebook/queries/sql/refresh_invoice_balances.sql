-- uses: ledger
SELECT i.side, i.invoice_id, coalesce(sum(amount_paid), 0) AS paid_amount,
       total_amount - paid_amount AS remaining_amount, max(payment_date) AS last_payment_date,
       CASE WHEN i.created_at >= TIMESTAMP '2026-07-01' THEN 'INSERTED'
            WHEN max(p.created_at) >= TIMESTAMP '2026-07-01' THEN 'UPDATED'
            ELSE 'UNCHANGED' END AS merge_action
FROM all_invoices i
LEFT JOIN all_payments p ON p.side = i.side AND p.invoice_id = i.invoice_id AND NOT p.is_deleted
WHERE NOT i.is_deleted
GROUP BY i.side, i.invoice_id, total_amount, i.created_at
