-- uses: ledger forms intake
SELECT submission_id, outcome, total_amount FROM judged
