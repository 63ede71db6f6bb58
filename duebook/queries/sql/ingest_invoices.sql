-- uses: ledger forms intake
SELECT submission_id, outcome, amount, tax_amount, total_amount FROM judged
