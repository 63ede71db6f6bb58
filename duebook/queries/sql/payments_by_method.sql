-- uses: ledger
SELECT side,
       CASE WHEN month IS NULL AND method IS NULL THEN 'SIDE'
            WHEN month IS NULL THEN 'METHOD'
            WHEN method IS NULL THEN 'MONTH'
            ELSE 'DETAIL' END AS total_level,
       coalesce(month, 'ALL') AS payment_month, coalesce(method, 'ALL') AS payment_method,
       count(*) AS payment_count, count(DISTINCT partner_id) AS partner_count,
       sum(amount_paid) AS amount_total
FROM (SELECT side, partner_id, amount_paid, strftime(payment_date, '%Y-%m') AS month,
             payment_method AS method
      FROM payments)
GROUP BY side, CUBE (month, method)
