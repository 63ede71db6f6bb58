-- uses: ledger load
, winners AS (
    SELECT *, upper(rtrim(partner_code, ' ')) AS code
    FROM supplied ANTI JOIN long_texts USING (source_table, line_id)
    WHERE source_table = 'load_partners' AND side IN ('AR', 'AP')
      AND partner_code IS NOT NULL AND company_name IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY side, code)
),
stored AS (SELECT *, upper(rtrim(partner_code, ' ')) AS code FROM all_partners)
SELECT side, partner_id, partner_code, company_name, contact_name, email, phone, address, tax_code,
       is_deleted, created_at, updated_at, 'UNCHANGED' AS merge_action
FROM stored ANTI JOIN winners USING (side, code)
UNION ALL
SELECT side, s.partner_id, s.partner_code, w.company_name, w.contact_name, w.email, w.phone,
       w.address, w.tax_code, s.is_deleted, s.created_at, TIMESTAMP '2026-07-27 18:00:00', 'UPDATED'
FROM stored s JOIN winners w USING (side, code)
UNION ALL
SELECT side,
       (SELECT coalesce(max(partner_id), 0) FROM stored s WHERE s.side = w.side)
       + row_number() OVER (PARTITION BY side ORDER BY line_id),
       partner_code, company_name, contact_name, email, phone, address, tax_code, false,
       TIMESTAMP '2026-07-27 18:00:00', TIMESTAMP '2026-07-27 18:00:00', 'INSERTED'
FROM winners w ANTI JOIN stored USING (side, code)
