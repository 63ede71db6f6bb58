-- uses: ledger
, serials AS (
    SELECT DISTINCT split_part(number, '-', 1) AS series, split_part(number, '-', 2)::BIGINT
        AS serial
    FROM (SELECT upper(rtrim(invoice_number, ' ')) AS number FROM ar_invoices)
    WHERE regexp_full_match(number, '[A-Z0-9]+-[0-9]{1,18}')
)
SELECT series, serial + 1 AS first_missing,
       lead(serial) OVER (PARTITION BY series ORDER BY serial) - 1 AS last_missing,
       last_missing - serial AS missing_count
FROM serials
QUALIFY missing_count > 0
