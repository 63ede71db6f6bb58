-- uses: ledger forms intake
SELECT submission_id,
       TRY_CAST(((p.amount + 5000) // 10000)::DECIMAL(31, 0) * 0.01 AS DECIMAL(18, 2)) AS amount,
       TRY_CAST(try((p.amount * tax_rate + 5000000000) // 10000000000)::DECIMAL(31, 0) * 0.01
                AS DECIMAL(18, 2)) AS tax_amount,
       TRY_CAST(total_cents::DECIMAL(31, 0) * 0.01 AS DECIMAL(18, 2)) AS total_amount
FROM priced p
WHERE reject_reason IS NULL
