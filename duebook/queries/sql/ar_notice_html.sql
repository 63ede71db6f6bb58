-- uses: ledger balances html
SELECT invoice_id, email,
       concat('<p>', company_name, '</p><p>Invoice ', invoice_number, ' of ', invoice_date,
              ', due ', due_date, ', is ', overdue_days, ' days late.</p><p>Please pay ',
              remaining_amount, ' VND by 2026-07-30.</p>') AS body_html
FROM html_safe
WHERE side = 'AR' AND overdue_days > 0
