-- uses: ledger balances
SELECT aging_bucket,
       row_number() OVER (PARTITION BY aging_bucket
                          ORDER BY sum(remaining_amount) DESC, partner_id) AS rank_no,
       partner_id AS customer_id, company_name AS customer_name,
       sum(remaining_amount) AS overdue_amount, count(*) AS invoice_count,
       first(invoice_id ORDER BY remaining_amount DESC, invoice_id) AS largest_invoice_id
FROM open_items
WHERE side = 'AR' AND overdue_days > 0
GROUP BY aging_bucket, partner_id, company_name
QUALIFY rank_no <= 20
