-- uses: ledger history
SELECT month_end, from_bucket, to_bucket, count(*) AS invoice_count,
       sum(remaining_amount) AS opening_amount,
       opening_amount / sum(opening_amount) OVER (PARTITION BY month_end, from_bucket) AS roll_rate
FROM moves
GROUP BY month_end, from_bucket, to_bucket
