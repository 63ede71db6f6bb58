-- uses: ledger balances
SELECT side, invoice_id, total_amount, paid_amount, status AS old_status,
       CASE WHEN paid_amount >= total_amount THEN 'Paid'
            WHEN paid_amount > 0 THEN 'Partially Paid'
            ELSE 'Unpaid' END AS new_status,
       TIMESTAMP '2026-07-27 18:00:00' AS updated_at
FROM balances
WHERE status <> new_status
