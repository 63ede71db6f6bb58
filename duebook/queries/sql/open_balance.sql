-- uses: ledger balances
SELECT side, partner_id, p.partner_code, count(invoice_id) AS open_invoices,
       coalesce(sum(remaining_amount), 0) AS open_amount, min(due_date) AS oldest_due_date
FROM partners p LEFT JOIN open_items USING (side, partner_id)
GROUP BY ALL
