-- uses: ledger balances
SELECT side, partner_id, row_number() OVER largest_first AS rank_no, open_amount,
       sum(open_amount) OVER largest_first AS cumulative_amount,
       open_amount / sum(open_amount) OVER (PARTITION BY side) AS amount_share,
       cumulative_amount / sum(open_amount) OVER (PARTITION BY side) AS cumulative_share
FROM accounts
WHERE open_amount > 0
WINDOW largest_first AS (PARTITION BY side ORDER BY open_amount DESC, partner_id)
