-- uses: ledger balances netting
SELECT side, invoice_id, invoice_number, remaining_amount - netted_amount AS remaining_after,
       if(paid_amount + netted_amount >= total_amount, 'Paid', 'Partially Paid') AS status
FROM received JOIN balances USING (side, invoice_id)
