-- uses: ledger
SELECT side, invoice_id, count(*) AS payment_count, sum(amount_paid) AS paid_amount
FROM all_payments
WHERE NOT is_deleted
GROUP BY ALL
