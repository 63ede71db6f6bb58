-- uses: ledger entries
, running AS (
    SELECT e.*, credit_limit,
           sum(signed_amount) OVER (PARTITION BY partner_id
                                    ORDER BY e.created_at, entry_type, entry_id) AS balance_after
    FROM entries e JOIN partners USING (side, partner_id)
    WHERE side = 'AR' AND credit_limit > 0
)
SELECT entry_id AS invoice_id, partner_id AS customer_id,
       row_number() OVER (PARTITION BY partner_id ORDER BY created_at, entry_id) AS alert_no,
       created_at AS alerted_at, credit_limit, balance_after
FROM running
WHERE entry_type = 'INVOICE' AND balance_after > credit_limit
  AND balance_after - signed_amount <= credit_limit
