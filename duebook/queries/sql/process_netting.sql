-- uses: ledger balances netting
, booked AS (
    SELECT *, coalesce(netting_date, DATE '2026-07-27') AS payment_date,
           (SELECT coalesce(max(payment_id), 0) FROM all_payments p WHERE p.side = a.side)
           + row_number() OVER (PARTITION BY side ORDER BY request_id, invoice_id) AS payment_id
    FROM allocations a
)
SELECT request_id, side, invoice_id,
       concat('PAY-', side, '-NET-', invoice_id, '-P', hex(payment_id)) AS payment_number,
       payment_date, amount_paid, 'Netting' AS payment_method,
       left(concat_ws('-', 'NETTING', customer_code, supplier_code,
                      strftime(payment_date, '%Y%m%d')), 100) AS reference_number,
       if(remaining_after = 0, 'Paid', 'Partially Paid') AS new_status
FROM booked
