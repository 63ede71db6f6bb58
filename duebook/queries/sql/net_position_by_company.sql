-- uses: ledger balances
SELECT coalesce(company, '') AS tax_code,
       count(*) FILTER (side = 'AR') AS customer_accounts,
       count(*) FILTER (side = 'AP') AS supplier_accounts,
       sum(if(side = 'AR', open_amount, 0)) AS open_ar,
       sum(if(side = 'AP', open_amount, 0)) AS open_ap,
       open_ar - open_ap AS net_position,
       if(company IS NULL, 0, least(open_ar, open_ap)) AS nettable_amount
FROM accounts
GROUP BY company
