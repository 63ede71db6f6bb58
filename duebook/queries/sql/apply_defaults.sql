-- uses: load
SELECT source_table, line_id, credit_limit, tax_amount, status, payment_method, is_deleted,
       TIMESTAMP '2026-07-27 18:00:00' AS created_at, TIMESTAMP '2026-07-27 18:00:00' AS updated_at
FROM lines
