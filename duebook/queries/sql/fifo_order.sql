-- uses: ledger balances
SELECT side, partner_id, invoice_id, invoice_date, queue_no, remaining_amount, amount_ahead
FROM queue
