-- uses: load
SELECT source_table, line_id, column_name, count(*) OVER same AS line_count,
       min(line_id) OVER same AS first_line_id
FROM cells
WHERE text IS NOT NULL
  AND (source_table, column_name) IN (
      ('load_partners', 'partner_id'), ('load_partners', 'partner_code'),
      ('load_invoices', 'invoice_id'), ('load_invoices', 'invoice_number'),
      ('load_payments', 'payment_id'), ('load_payments', 'payment_number'))
WINDOW same AS (PARTITION BY source_table, side, column_name, upper(rtrim(text, ' ')))
QUALIFY line_count > 1
