-- uses: ledger balances
, periods AS (
    SELECT period_no, DATE '2026-07-27' + 7 * (period_no::INT - 1) AS first_day
    FROM range(15) AS numbers(period_no)
)
SELECT period_no, if(period_no > 0, first_day, NULL) AS period_start,
       sum(if(side = 'AR', remaining_amount, 0)) AS receipts_due,
       sum(if(side = 'AP', remaining_amount, 0)) AS payments_due,
       receipts_due - payments_due AS net_due,
       sum(net_due) OVER (ORDER BY period_no) AS cumulative_net
FROM periods
LEFT JOIN open_items
       ON (period_no = 0 OR due_date >= first_day) AND (period_no = 14 OR due_date < first_day + 7)
GROUP BY period_no, first_day
