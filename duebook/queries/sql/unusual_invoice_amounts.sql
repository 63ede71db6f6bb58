-- uses: ledger
, usual AS (
    SELECT side, partner_id, count(*) AS invoice_count,
           list(total_amount ORDER BY total_amount)[(count(*) + 1) // 2] AS median_amount
    FROM invoices
    GROUP BY side, partner_id
)
SELECT side, invoice_id, partner_id, total_amount, invoice_count, median_amount,
       total_amount / median_amount AS times_median
FROM invoices JOIN usual USING (side, partner_id)
WHERE invoice_count >= 5 AND median_amount > 0
  AND total_amount >= 10 * median_amount::DECIMAL(28, 2)
