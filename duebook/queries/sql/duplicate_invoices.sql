-- uses: ledger forms intake
SELECT submission_id, side, invoice_number, partner_id
FROM judged
WHERE outcome = 'DUPLICATE_NUMBER'
