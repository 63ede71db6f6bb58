-- uses: ledger updates
, timeline AS (
    SELECT customer_id, credit_limit, NULL::TIMESTAMP AS valid_from FROM ar_customers
    UNION ALL
    SELECT row_id, arg_max(new_credit_limit, update_id), changed_at
    FROM applied
    WHERE new_credit_limit IS NOT NULL
    GROUP BY row_id, changed_at
),
versions AS (
    SELECT * FROM timeline
    QUALIFY credit_limit IS DISTINCT FROM
            lag(credit_limit) OVER (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
)
SELECT customer_id, row_number() OVER in_time AS version_no, credit_limit, valid_from,
       lead(valid_from) OVER in_time AS valid_to
FROM versions
WINDOW in_time AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
