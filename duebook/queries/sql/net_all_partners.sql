-- uses: ledger balances pairs
SELECT side, invoice_id, customer_id, supplier_id,
       least(remaining_amount, least(open_ar, open_ap) - amount_ahead) AS amount_paid,
       remaining_amount - amount_paid AS remaining_after,
       if(remaining_after = 0, 'Paid', 'Partially Paid') AS new_status,
       left(concat_ws('-', 'NETTING', customer_code, supplier_code, '20260727'), 100)
           AS reference_number
FROM (SELECT *, unnest(['AR', 'AP']) AS side, unnest([customer_id, supplier_id]) AS partner_id
      FROM pairs WHERE NOT repeated)
JOIN queue USING (side, partner_id)
WHERE amount_paid > 0
