-- uses: ledger balances
, laid AS (
    SELECT *, sum(remaining_amount) OVER (PARTITION BY side ORDER BY invoice_id)
        AS cumulative_amount
    FROM open_items
)
SELECT side, invoice_id, partner_id, remaining_amount, cumulative_amount,
       (floor(cumulative_amount)::BIGINT + 63000000) // 100000000
       - (floor(cumulative_amount - remaining_amount)::BIGINT + 63000000) // 100000000 AS hit_count
FROM laid
WHERE hit_count > 0
