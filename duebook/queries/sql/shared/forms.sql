trimmed AS (
    SELECT submission_id,
           nullif(trim(COLUMNS(* EXCLUDE (submission_id, description, submitted_at)), ' '), ''),
           coalesce(trim(description, ' '), '') AS description
    FROM invoice_submissions
),
-- Numbers are kept as whole millionths. One too large even for that stands in as 10^30 of them.
numbers AS (
    SELECT DISTINCT typed,
           if(typed LIKE '-%', -1, 1) * least(
               (TRY_CAST(ltrim(split_part(typed, '.', 1), '+-0')
                         || rpad(left(split_part(typed, '.', 2), 7), 7, '0') AS HUGEINT) + 5) // 10,
               1e30::HUGEINT) AS millionths
    FROM (SELECT unnest([amount, tax_rate]) AS typed FROM trimmed)
    WHERE regexp_full_match(typed, '[+-]?[0-9]+([.][0-9]+)?')
),
real_days AS (
    SELECT DISTINCT typed, TRY_CAST(typed AS DATE) AS day
    FROM (SELECT unnest([invoice_date, due_date]) AS typed FROM trimmed)
    WHERE regexp_full_match(typed, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND typed >= '0001'
),
forms AS (
    SELECT submission_id, invoice_type, invoice_number, partner_code, issued.day AS invoice_date,
           due.day AS due_date, a.millionths AS amount, r.millionths AS tax_rate, description,
           CASE WHEN invoice_type || invoice_number || partner_code || t.invoice_date || t.due_date
                     || t.amount || t.tax_rate IS NULL THEN 'MISSING_FIELD'
                WHEN invoice_type NOT IN ('AR', 'AP') THEN 'BAD_TYPE'
                WHEN a.millionths IS NULL THEN 'AMOUNT_NOT_NUMERIC'
                WHEN a.millionths <= 0 THEN 'AMOUNT_NOT_POSITIVE'
                WHEN r.millionths IS NULL THEN 'RATE_NOT_NUMERIC'
                WHEN r.millionths < 0 THEN 'RATE_NEGATIVE'
                WHEN issued.day IS NULL THEN 'BAD_INVOICE_DATE'
                WHEN due.day IS NULL THEN 'BAD_DUE_DATE'
                WHEN due.day < issued.day THEN 'DUE_BEFORE_INVOICE' END AS reject_reason
    FROM trimmed t
    LEFT JOIN numbers a ON a.typed = t.amount
    LEFT JOIN numbers r ON r.typed = t.tax_rate
    LEFT JOIN real_days issued ON issued.typed = t.invoice_date
    LEFT JOIN real_days due ON due.typed = t.due_date
)
