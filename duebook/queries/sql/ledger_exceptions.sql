-- uses: ledger
, paid_invoices AS (
    SELECT i.side, i.invoice_id, i.partner_id, i.is_deleted, amount, tax_amount, total_amount,
           count(payment_id) AS payment_count, coalesce(sum(amount_paid), 0) AS paid,
           sum(amount_paid) FILTER (payment_date < invoice_date) AS prepaid
    FROM all_invoices i
    LEFT JOIN all_payments p ON p.side = i.side AND p.invoice_id = i.invoice_id AND NOT p.is_deleted
    GROUP BY ALL
)
SELECT side, invoice_id, partner_id, 'PAID_BUT_DELETED' AS finding, paid AS finding_amount
FROM paid_invoices WHERE is_deleted AND payment_count > 0
UNION ALL
SELECT side, invoice_id, partner_id, 'TOTAL_MISMATCH', total_amount - amount - tax_amount
FROM paid_invoices WHERE NOT is_deleted AND total_amount <> amount + tax_amount
UNION ALL
SELECT side, invoice_id, partner_id, 'OVERPAID', paid - total_amount
FROM paid_invoices WHERE NOT is_deleted AND paid > total_amount
UNION ALL
SELECT side, invoice_id, partner_id, 'PAID_BEFORE_ISSUE', prepaid
FROM paid_invoices WHERE NOT is_deleted AND prepaid IS NOT NULL
UNION ALL
SELECT side, invoice_id, partner_id, 'HIDDEN_BALANCE', total_amount - paid
FROM paid_invoices ANTI JOIN partners USING (side, partner_id)
WHERE NOT is_deleted AND total_amount > paid
