-- uses: ledger balances netting
SELECT side, invoice_id, netted_amount, payment_count,
       b.remaining_amount - netted_amount AS remaining_amount,
       if(b.remaining_amount = netted_amount, 'Paid', 'Partially Paid') AS status
FROM received JOIN balances b USING (side, invoice_id)
