-- uses: ledger
SELECT payment_date,
       sum(if(side = 'AR' AND payment_method <> 'Netting', amount_paid, 0)) AS cash_in,
       sum(if(side = 'AP' AND payment_method <> 'Netting', amount_paid, 0)) AS cash_out,
       cash_in - cash_out AS net_cash,
       sum(if(side = 'AR' AND payment_method = 'Netting', amount_paid, 0)) AS netted_in,
       sum(if(side = 'AP' AND payment_method = 'Netting', amount_paid, 0)) AS netted_out,
       count(*) AS payment_count,
       count(*) FILTER (created_at::DATE - payment_date > 7) AS late_entries
FROM all_payments
WHERE NOT is_deleted
GROUP BY payment_date
