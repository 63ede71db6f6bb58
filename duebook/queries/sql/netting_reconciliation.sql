-- uses: ledger
SELECT coalesce(p.reference_number, '') AS reference_number,
       count(*) FILTER (side = 'AR' AND NOT is_deleted) AS ar_count,
       sum(if(side = 'AR' AND NOT is_deleted, amount_paid, 0)) AS ar_amount,
       count(*) FILTER (side = 'AP' AND NOT is_deleted) AS ap_count,
       sum(if(side = 'AP' AND NOT is_deleted, amount_paid, 0)) AS ap_amount,
       count(*) FILTER (is_deleted) AS voided_count,
       ar_amount - ap_amount AS difference,
       CASE WHEN ar_count + ap_count = 0 THEN 'VOIDED'
            WHEN ar_count * ap_count = 0 THEN 'ONE_SIDED'
            WHEN difference <> 0 THEN 'UNBALANCED'
            ELSE 'BALANCED' END AS verdict
FROM all_payments p
WHERE payment_method = 'Netting'
GROUP BY 1
