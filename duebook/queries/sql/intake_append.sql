-- uses: ledger forms intake
SELECT side,
       (SELECT coalesce(max(invoice_id), 0) FROM all_invoices i WHERE i.side = j.side)
       + row_number() OVER (PARTITION BY side ORDER BY submission_id) AS invoice_id,
       invoice_number, partner_id, invoice_date, due_date, amount, tax_amount, total_amount,
       description, 'Unpaid' AS status, false AS is_deleted,
       TIMESTAMP '2026-07-27 18:00:00' AS created_at, TIMESTAMP '2026-07-27 18:00:00' AS updated_at
FROM judged j
WHERE outcome = 'ACCEPTED'
