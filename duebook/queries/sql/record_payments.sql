-- uses: ledger load
, faulty AS (
    SELECT source_table, line_id FROM missing_values WHERE column_name != 'payment_id'
    UNION SELECT source_table, line_id FROM long_texts
    UNION SELECT source_table, line_id FROM bad_values
),
checked AS (
    SELECT l.line_id, l.side, l.invoice_id, l.payment_method, l.amount_paid, l.is_deleted,
           upper(rtrim(l.payment_number, ' ')) AS number_key, i.total_amount,
           CASE WHEN f.line_id IS NOT NULL THEN 'INVALID'
                WHEN i.invoice_id IS NULL THEN 'INVOICE_NOT_FOUND' END AS refusal
    FROM lines l
    LEFT JOIN faulty f ON f.source_table = l.source_table AND f.line_id = l.line_id
    LEFT JOIN all_invoices i ON i.side = l.side AND i.invoice_id = l.invoice_id
    WHERE l.source_table = 'load_payments'
),
recorded AS (
    SELECT c.* FROM checked c
    ANTI JOIN all_payments p ON p.side = c.side AND upper(rtrim(p.payment_number, ' ')) = number_key
    WHERE refusal IS NULL
    QUALIFY line_id = min(line_id) OVER (PARTITION BY c.side, number_key)
),
written AS (
    SELECT line_id, payment_method,
           row_number() OVER (PARTITION BY side ORDER BY line_id)
           + (SELECT coalesce(max(payment_id), 0) FROM all_payments p WHERE p.side = r.side)
               AS payment_id,
           total_amount
           - sum(if(is_deleted, 0, amount_paid)) OVER (PARTITION BY side, invoice_id)
           - (SELECT coalesce(sum(p.amount_paid), 0) FROM all_payments p
              WHERE p.side = r.side AND p.invoice_id = r.invoice_id AND NOT p.is_deleted)
               AS remaining_amount
    FROM recorded r
)
SELECT c.line_id, side,
       coalesce(refusal, if(w.line_id IS NULL, 'DUPLICATE_NUMBER', 'RECORDED')) AS outcome,
       payment_id, w.payment_method, remaining_amount
FROM checked c LEFT JOIN written w ON w.line_id = c.line_id
