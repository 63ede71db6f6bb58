-- uses: ledger
, legs(side, entry_type, entry_id, account, entry_date, partner_id, debit_if_ar) AS (
    SELECT side, 'INVOICE', invoice_id,
           unnest(if(side = 'AR', ['RECEIVABLES', 'OUTPUT_TAX', 'SALES'],
                     ['PAYABLES', 'INPUT_TAX', 'PURCHASES'])),
           invoice_date, partner_id,
           unnest([total_amount, -tax_amount, tax_amount::DECIMAL(28, 2) - total_amount])
    FROM invoices
    UNION ALL
    SELECT side, 'PAYMENT', payment_id,
           unnest([if(side = 'AR', 'RECEIVABLES', 'PAYABLES'),
                   CASE payment_method WHEN 'Cash' THEN 'CASH' WHEN 'Netting' THEN 'NETTING'
                                       ELSE 'BANK' END]),
           payment_date, partner_id, unnest([-amount_paid, amount_paid])
    FROM payments
)
SELECT * EXCLUDE debit_if_ar, if(side = 'AR', debit_if_ar, -debit_if_ar) AS signed_amount
FROM legs
WHERE debit_if_ar != 0
