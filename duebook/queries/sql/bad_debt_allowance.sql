-- uses: ledger history
, chances AS MATERIALIZED (
    SELECT aging_bucket AS from_bucket, coalesce(to_bucket, aging_bucket) AS to_bucket,
           count(*) / sum(count(*)) OVER (PARTITION BY aging_bucket) AS chance
    FROM buckets LEFT JOIN moves ON moves.from_bucket = aging_bucket
    GROUP BY aging_bucket, moves.to_bucket
),
unpaid AS (
    SELECT 0 AS months, aging_bucket, 1::DOUBLE AS unpaid_probability FROM buckets
    UNION ALL
    SELECT months + 1, from_bucket, sum(chance * unpaid_probability)
    FROM unpaid JOIN chances ON to_bucket = aging_bucket
    WHERE months < 12
    GROUP BY months, from_bucket
)
SELECT b.aging_bucket,
       (SELECT count(*) FROM moves WHERE from_bucket = b.aging_bucket) AS move_count,
       coalesce(u.unpaid_probability, 0) AS unpaid_probability,
       coalesce(o.amount, 0) AS open_amount,
       coalesce(o.amount * u.unpaid_probability, 0) AS allowance
FROM buckets b
LEFT JOIN unpaid u ON u.aging_bucket = b.aging_bucket AND months = 12
LEFT JOIN (SELECT aging_bucket, sum(remaining_amount) AS amount FROM open_at_month_ends
           WHERE side = 'AR' AND month_end = DATE '2026-06-30' GROUP BY ALL) o
       ON o.aging_bucket = b.aging_bucket
