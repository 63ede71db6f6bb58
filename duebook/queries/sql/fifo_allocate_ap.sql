-- uses: ledger balances netting
SELECT request_id, invoice_id, amount_paid, remaining_after FROM allocations WHERE side = 'AP'
