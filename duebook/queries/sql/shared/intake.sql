priced AS (
    SELECT f.*, invoice_type AS side, upper(invoice_number) AS number_key,
           (SELECT min(partner_id) FROM partners p
            WHERE p.side = f.invoice_type
              AND upper(rtrim(p.partner_code, ' ')) = upper(f.partner_code)
           ) AS partner_id,
           if(abs(amount::DOUBLE * (tax_rate + 1000000)) < 1e30, amount, NULL) AS bounded,
           (bounded + 5000) // 10000 AS amount_cents,
           (bounded * tax_rate + 5000000000) // 10000000000 AS tax_cents,
           (bounded * (tax_rate + 1000000) + 5000000000) // 10000000000 AS total_cents,
           coalesce(amount_cents > 0 AND total_cents < 1000000000000000000
                    AND length(invoice_number) <= 50 AND length(description) <= 250, false) AS fits
    FROM forms f
),
used_numbers AS (
    SELECT side, upper(rtrim(invoice_number, ' ')) AS number_key, bool_or(NOT is_deleted) AS is_live
    FROM all_invoices
    GROUP BY ALL
),
verdicts AS (
    SELECT *,
           CASE WHEN reject_reason IS NOT NULL THEN reject_reason
                WHEN partner_id IS NULL THEN 'PARTNER_NOT_FOUND'
                WHEN is_live OR submission_id > min(submission_id) FILTER (
                    reject_reason IS NULL AND partner_id IS NOT NULL AND is_live IS NULL AND fits
                ) OVER (PARTITION BY side, number_key) THEN 'DUPLICATE_NUMBER'
                WHEN NOT is_live OR NOT fits THEN 'CONSTRAINT_VIOLATION'
                ELSE 'ACCEPTED' END AS outcome
    FROM priced LEFT JOIN used_numbers USING (side, number_key)
),
judged AS (
    SELECT * EXCLUDE (amount),
           (if(outcome = 'ACCEPTED', amount_cents, NULL)::BIGINT * 0.01)::DECIMAL(18, 2) AS amount,
           (if(outcome = 'ACCEPTED', tax_cents, NULL)::BIGINT * 0.01)::DECIMAL(18, 2) AS tax_amount,
           (if(outcome = 'ACCEPTED', total_cents, NULL)::BIGINT * 0.01)::DECIMAL(18, 2)
               AS total_amount
    FROM verdicts
)
