-- uses: ledger balances netting
SELECT request_id, customer_id, supplier_id, netted_amount FROM offsets WHERE netted_amount > 0
