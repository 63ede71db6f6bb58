-- uses: ledger balances
, credits AS (
    SELECT side, partner_id, invoice_id, -remaining_amount AS credit,
           sum(-remaining_amount) OVER (PARTITION BY side, partner_id
                                        ORDER BY invoice_date, invoice_id) AS ends_at
    FROM balances
    WHERE remaining_amount < 0
)
SELECT side, partner_id, c.invoice_id AS from_invoice_id, q.invoice_id AS to_invoice_id,
       least(ends_at, amount_ahead + remaining_amount)
       - greatest(ends_at - credit, amount_ahead) AS moved_amount
FROM credits c JOIN queue q USING (side, partner_id)
WHERE moved_amount > 0
