-- uses: ledger balances pairs
, laid AS (
    SELECT side, partner_id,
           sum(open_amount) OVER (PARTITION BY side, company ORDER BY partner_id) AS ends_at
    FROM accounts
),
overlaps_found AS (
    SELECT p.*, least(c.ends_at, s.ends_at) AS reached,
           reached - greatest(c.ends_at - open_ar, s.ends_at - open_ap) AS netted_amount,
           c.ends_at - reached AS ar_left, s.ends_at - reached AS ap_left
    FROM pairs p
    JOIN laid c ON c.side = 'AR' AND c.partner_id = customer_id
    JOIN laid s ON s.side = 'AP' AND s.partner_id = supplier_id
    WHERE repeated AND netted_amount > 0
)
SELECT tax_code,
       row_number() OVER (PARTITION BY tax_code ORDER BY customer_id, supplier_id) AS step_no,
       customer_id, supplier_id, netted_amount, ar_left, ap_left
FROM overlaps_found
