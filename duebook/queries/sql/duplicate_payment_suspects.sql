-- uses: ledger
SELECT side, payment_id, lag(payment_id) OVER alike AS previous_payment_id, invoice_id, amount_paid,
       payment_date - lag(payment_date) OVER alike AS days_apart,
       coalesce(nullif(upper(rtrim(reference_number, ' ')), '')
                = lag(upper(rtrim(reference_number, ' '))) OVER alike, false) AS same_reference
FROM all_payments
WHERE NOT is_deleted AND payment_method <> 'Netting'
WINDOW alike AS (PARTITION BY side, invoice_id, amount_paid ORDER BY payment_date, payment_id)
QUALIFY days_apart <= 3
