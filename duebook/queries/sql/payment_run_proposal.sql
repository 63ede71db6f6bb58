-- uses: ledger balances
, queued AS (
    SELECT *,
           (SELECT coalesce(sum(amount_paid), 0) FROM ar_payments
            WHERE NOT is_deleted AND payment_method <> 'Netting'
              AND payment_date BETWEEN DATE '2026-07-01' AND DATE '2026-07-27')
           - (sum(remaining_amount) OVER (ORDER BY due_date, invoice_id) - remaining_amount)
               AS cash_left
    FROM open_items
    WHERE side = 'AP' AND due_date <= DATE '2026-08-01'
)
SELECT invoice_id, invoice_number, partner_id AS supplier_id, due_date, remaining_amount,
       least(remaining_amount, greatest(cash_left, 0)) AS proposed_amount,
       CASE WHEN cash_left >= remaining_amount THEN 'PAY'
            WHEN cash_left > 0 THEN 'PART_PAY'
            ELSE 'DEFER' END AS decision
FROM queued
