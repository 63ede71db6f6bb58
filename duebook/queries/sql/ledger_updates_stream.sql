-- uses: ledger updates
SELECT * FROM updated
