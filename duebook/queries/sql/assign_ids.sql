-- uses: ledger load
, stored AS (
    SELECT 'load_partners' AS source_table, side, max(partner_id) AS highest
    FROM all_partners
    GROUP BY ALL
    UNION ALL SELECT 'load_invoices', side, max(invoice_id) FROM all_invoices GROUP BY ALL
    UNION ALL SELECT 'load_payments', side, max(payment_id) FROM all_payments GROUP BY ALL
),
numbered AS (
    SELECT *, coalesce(highest, 0)
              + row_number() OVER (PARTITION BY source_table, side ORDER BY line_id) AS new_id
    FROM supplied LEFT JOIN stored USING (source_table, side)
    WHERE side IN ('AR', 'AP')
)
SELECT source_table, line_id, side, new_id,
       (SELECT arg_min(p.new_id, p.line_id) FROM numbered p
        WHERE p.side = c.side
          AND p.own_id = if(c.source_table = 'load_invoices', c.partner_id, c.invoice_id)
          AND p.source_table = CASE c.source_table WHEN 'load_invoices' THEN 'load_partners'
                                                   WHEN 'load_payments' THEN 'load_invoices' END
       ) AS new_parent_id
FROM numbered c
