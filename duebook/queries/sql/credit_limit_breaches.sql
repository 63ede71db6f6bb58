-- uses: ledger entries
, changes AS (
    SELECT partner_id, credit_limit, entry_date AS day, sum(signed_amount) AS change
    FROM entries JOIN partners USING (side, partner_id)
    WHERE side = 'AR' AND credit_limit > 0
    GROUP BY ALL
),
every_day AS (
    SELECT partner_id, credit_limit,
           unnest(generate_series(min(day), DATE '2026-07-27', INTERVAL 1 DAY))::DATE AS day
    FROM changes
    GROUP BY partner_id, credit_limit
),
days_over AS (
    SELECT partner_id, day, sum(change) OVER (PARTITION BY partner_id ORDER BY day) AS balance
    FROM every_day LEFT JOIN changes USING (partner_id, credit_limit, day)
    QUALIFY balance > credit_limit
)
SELECT partner_id AS customer_id, min(day) AS first_day, max(day) AS last_day,
       count(*) AS day_count, max(balance) AS peak_balance,
       max(day) = DATE '2026-07-27' AS is_ongoing
FROM (SELECT *, day - (row_number() OVER (PARTITION BY partner_id ORDER BY day))::INT AS run
      FROM days_over)
GROUP BY partner_id, run
