-- uses: ledger balances
SELECT side, invoice_id, invoice_number, partner_code, due_date, remaining_amount FROM open_items
