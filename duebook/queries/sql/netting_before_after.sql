-- uses: ledger balances netting
SELECT side, invoice_id, invoice_number, partner_id, remaining_amount AS remaining_before,
       status AS status_before, remaining_amount - coalesce(netted_amount, 0) AS remaining_after,
       CASE WHEN netted_amount IS NULL THEN status
            WHEN remaining_after = 0 THEN 'Paid'
            ELSE 'Partially Paid' END AS status_after
FROM balances
SEMI JOIN legs USING (side, partner_id)
LEFT JOIN received USING (side, invoice_id)
