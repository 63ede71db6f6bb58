-- uses: ledger balances html
SELECT page_no, count(*) AS invoice_count, sum(remaining_amount) AS remaining_total,
       string_agg(concat('<tr><td>', invoice_number, '</td><td>', company_name, '</td><td>',
                         due_date, '</td><td>', remaining_amount, '</td></tr>'),
                  '' ORDER BY due_date, invoice_id) AS rows_html
FROM (SELECT *, (row_number() OVER (ORDER BY due_date, invoice_id) + 9) // 10 AS page_no
      FROM html_safe
      WHERE side = 'AP' AND due_date BETWEEN DATE '2026-07-27' AND DATE '2026-08-01')
GROUP BY page_no
