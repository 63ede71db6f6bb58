valid AS (
    SELECT * FROM lines
    ANTI JOIN missing_values USING (source_table, line_id)
    ANTI JOIN long_texts USING (source_table, line_id)
    ANTI JOIN bad_values USING (source_table, line_id)
),
-- Parents first: each step takes the valid lines whose parent the step before has loaded.
placed AS (
    SELECT source_table, line_id, side, own_id,
           line_id = min(line_id) OVER (PARTITION BY side, own_id)
           AND line_id = min(line_id) OVER (PARTITION BY side, upper(rtrim(own_key, ' ')))
               AS is_first
    FROM valid
    WHERE source_table = 'load_partners'
    UNION ALL
    SELECT v.source_table, v.line_id, v.side, v.own_id,
           v.line_id = min(v.line_id) OVER (PARTITION BY v.side, v.own_id)
           AND v.line_id = min(v.line_id) OVER (PARTITION BY v.side, upper(rtrim(own_key, ' ')))
    FROM valid v
    JOIN placed p
      ON p.is_first AND p.side = v.side
     AND p.own_id = if(v.source_table = 'load_invoices', v.partner_id, v.invoice_id)
     AND p.source_table = CASE v.source_table WHEN 'load_invoices' THEN 'load_partners'
                                              WHEN 'load_payments' THEN 'load_invoices' END
),
load_outcomes AS (
    SELECT source_table, line_id, l.side,
           CASE WHEN v.side IS NULL THEN 'INVALID'
                WHEN is_first IS NULL THEN 'ORPHAN'
                WHEN NOT is_first THEN 'DUPLICATE'
                ELSE 'LOADED' END AS outcome
    FROM lines l
    LEFT JOIN valid v USING (source_table, line_id)
    LEFT JOIN placed USING (source_table, line_id)
)
