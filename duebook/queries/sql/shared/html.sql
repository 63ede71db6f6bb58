html_safe AS (
    SELECT * EXCLUDE (company_name, invoice_number),
           replace(replace(replace(replace(replace(COLUMNS(['company_name', 'invoice_number']),
               '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#39;')
    FROM open_items
)
