-- uses: forms
SELECT * REPLACE (
    TRY_CAST(amount::DECIMAL(31, 0) * 0.000001 AS DECIMAL(24, 6)) AS amount,
    TRY_CAST(tax_rate::DECIMAL(31, 0) * 0.000001 AS DECIMAL(24, 6)) AS tax_rate)
FROM forms
