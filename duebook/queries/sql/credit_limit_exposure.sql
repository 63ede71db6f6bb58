-- uses: ledger balances
SELECT partner_id AS customer_id, credit_limit, open_amount,
       (SELECT coalesce(sum(remaining_amount), 0) FROM open_items o
        WHERE o.side = a.side AND o.partner_id = a.partner_id
          AND overdue_days > 0) AS overdue_amount,
       if(credit_limit > 0, credit_limit - open_amount, NULL) AS headroom,
       if(credit_limit > 0, open_amount / credit_limit, NULL) AS utilisation,
       CASE WHEN credit_limit <= 0 THEN 'NO_LIMIT' WHEN headroom < 0 THEN 'OVER'
         ELSE 'WITHIN' END AS verdict
FROM accounts a
WHERE side = 'AR'
