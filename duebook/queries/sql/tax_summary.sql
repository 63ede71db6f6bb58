-- uses: ledger
SELECT month_start,
       sum(if(side = 'AR', amount, 0)) AS sales_amount,
       sum(if(side = 'AR' AND tax_amount = 0, amount, 0)) AS untaxed_sales,
       sum(if(side = 'AR', tax_amount, 0)) AS output_tax,
       sum(if(side = 'AP', amount, 0)) AS purchase_amount,
       sum(if(side = 'AP', tax_amount, 0)) AS input_tax,
       output_tax - input_tax AS net_tax,
       sum(net_tax) OVER (PARTITION BY year(month_start) ORDER BY month_start)
           AS net_tax_year_to_date
FROM (SELECT *, date_trunc('month', invoice_date)::DATE AS month_start FROM all_invoices)
WHERE NOT is_deleted
GROUP BY month_start
