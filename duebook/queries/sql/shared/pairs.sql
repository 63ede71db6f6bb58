pairs AS (
    SELECT c.partner_id AS customer_id, s.partner_id AS supplier_id, company AS tax_code,
           c.open_amount AS open_ar, s.open_amount AS open_ap,
           c.partner_code AS customer_code, s.partner_code AS supplier_code,
           count(*) OVER (PARTITION BY company) > 1 AS repeated
    FROM accounts c JOIN accounts s USING (company)
    WHERE c.side = 'AR' AND s.side = 'AP'
)
