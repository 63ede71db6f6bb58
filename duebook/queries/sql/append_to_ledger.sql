-- uses: ledger load judged_load
, stored AS (
    SELECT 'load_partners' AS source_table, side, partner_id AS id, partner_code AS stored_key
    FROM all_partners
    UNION ALL SELECT 'load_invoices', side, invoice_id, invoice_number FROM all_invoices
    UNION ALL SELECT 'load_payments', side, payment_id, payment_number FROM all_payments
),
loadable AS (
    SELECT source_table, line_id, l.side, own_id,
           if(source_table = 'load_invoices', partner_id, invoice_id) AS parent_id,
           (SELECT min(id) FROM stored s
            WHERE s.source_table = l.source_table AND s.side = l.side
              AND upper(rtrim(stored_key, ' ')) = upper(rtrim(own_key, ' '))) AS stored_id,
           (SELECT coalesce(max(id), 0) FROM stored s
            WHERE s.source_table = l.source_table AND s.side = l.side) AS highest
    FROM lines l JOIN load_outcomes USING (source_table, line_id)
    WHERE outcome = 'LOADED'
),
compared AS (
    SELECT c.*, p.source_table AS parent_table, p.line_id AS parent_line,
           CASE WHEN c.stored_id IS NOT NULL
                THEN if(c.source_table = 'load_partners', 'MATCHED', 'NUMBER_IN_USE')
                WHEN c.source_table = 'load_payments' AND p.stored_id IS NOT NULL THEN 'ORPHAN'
                ELSE 'APPENDED' END AS outcome
    FROM loadable c
    LEFT JOIN loadable p
      ON p.side = c.side AND p.own_id = c.parent_id
     AND p.source_table = CASE c.source_table WHEN 'load_invoices' THEN 'load_partners'
                                              WHEN 'load_payments' THEN 'load_invoices' END
),
numbered AS (
    SELECT *, CASE outcome
        WHEN 'MATCHED' THEN stored_id
        WHEN 'APPENDED'
        THEN highest + row_number() OVER (PARTITION BY source_table, side, outcome ORDER BY line_id)
        END AS ledger_id
    FROM compared
)
SELECT o.source_table, o.line_id, o.side, coalesce(n.outcome, o.outcome) AS outcome, n.ledger_id,
       if(n.outcome = 'APPENDED', p.ledger_id, NULL) AS ledger_parent_id
FROM load_outcomes o
LEFT JOIN numbered n ON n.source_table = o.source_table AND n.line_id = o.line_id
LEFT JOIN numbered p ON p.source_table = n.parent_table AND p.line_id = n.parent_line
