-- uses: ledger forms
SELECT submission_id, min(partner_id) AS partner_id, first(tax_code ORDER BY partner_id) AS tax_code
FROM forms f
LEFT JOIN partners p ON side = invoice_type
  AND upper(rtrim(p.partner_code, ' ')) = upper(f.partner_code)
GROUP BY submission_id
