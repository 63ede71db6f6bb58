-- uses: ledger history
, seen AS (
    SELECT i.side, i.partner_id, month_end,
           if(i.created_at::DATE <= month_end,
              total_amount - sum(if(p.created_at::DATE <= month_end, amount_paid, 0)), 0)
                  AS reported,
           total_amount - coalesce(sum(amount_paid), 0) AS restated
    FROM invoices i
    JOIN month_ends ON invoice_date <= month_end
    LEFT JOIN payments p ON p.side = i.side AND p.invoice_id = i.invoice_id
      AND payment_date <= month_end
    GROUP BY i.side, i.partner_id, i.invoice_id, i.created_at, total_amount, month_end
)
SELECT side, partner_id, month_end, sum(greatest(reported, 0)) AS reported_amount,
       sum(greatest(restated, 0)) AS restated_amount, restated_amount - reported_amount
           AS difference
FROM seen
GROUP BY side, partner_id, month_end
HAVING difference <> 0
