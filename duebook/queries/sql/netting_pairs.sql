-- uses: ledger balances pairs
SELECT customer_id, supplier_id, tax_code, open_ar, open_ap,
       if(repeated, NULL, least(open_ar, open_ap)) AS netting_amount,
       CASE WHEN repeated THEN 'PARTNER_REPEATED'
            WHEN netting_amount = 0 THEN 'NOTHING_TO_NET'
            ELSE 'NETTABLE' END AS verdict
FROM pairs
