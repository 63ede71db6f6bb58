-- uses: ledger entries
SELECT side, partner_id, row_number() OVER by_date AS line_no, entry_type, entry_id,
       document_number, entry_date, signed_amount, sum(signed_amount) OVER by_date AS balance
FROM entries
WINDOW by_date AS (PARTITION BY side, partner_id ORDER BY entry_date, entry_type, entry_id)
