by_code AS (
    SELECT side, upper(rtrim(partner_code, ' ')) AS code, partner_id,
           upper(rtrim(tax_code, ' ')) AS tax_key, open_amount
    FROM accounts
    QUALIFY partner_id = min(partner_id) OVER (PARTITION BY side, code)
),
requests AS (
    SELECT r.*, c.partner_id AS customer_id, s.partner_id AS supplier_id, c.tax_key,
           c.open_amount AS first_ar, s.open_amount AS first_ap,
           CASE WHEN c.partner_id IS NULL OR s.partner_id IS NULL THEN 'PARTNER_NOT_FOUND'
                WHEN c.tax_key IS NULL OR s.tax_key IS NULL OR c.tax_key <> s.tax_key
                THEN 'TAX_CODE_MISMATCH' END AS refusal
    FROM netting_requests r
    LEFT JOIN by_code c ON c.side = 'AR' AND c.code = upper(rtrim(customer_code, ' '))
    LEFT JOIN by_code s ON s.side = 'AP' AND s.code = upper(rtrim(supplier_code, ' '))
),
turns AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY tax_key ORDER BY request_id) AS turn
    FROM requests
    WHERE refusal IS NULL
),
-- One request after the other, each carrying the list of what has been netted before it.
steps AS (
    SELECT tax_key, turn, request_id, customer_id, supplier_id,
           first_ar AS open_ar, first_ap AS open_ap,
           []::STRUCT(c BIGINT, s BIGINT, amount DECIMAL(28, 2))[] AS earlier
    FROM turns
    WHERE turn = 1
    UNION ALL
    SELECT t.tax_key, t.turn, t.request_id, t.customer_id, t.supplier_id,
           t.first_ar - coalesce(list_sum([e.amount FOR e IN done IF e.c = t.customer_id]), 0),
           t.first_ap - coalesce(list_sum([e.amount FOR e IN done IF e.s = t.supplier_id]), 0),
           done
    FROM (SELECT tax_key, turn + 1 AS turn,
                 list_append(earlier, {c: customer_id, s: supplier_id,
                                       amount: least(open_ar, open_ap)}) AS done
          FROM steps) JOIN turns t USING (tax_key, turn)
),
offsets AS (
    SELECT r.*, open_ar, open_ap, least(open_ar, open_ap) AS netted_amount
    FROM requests r LEFT JOIN steps USING (request_id)
),
legs AS (
    SELECT *, 'AR' AS side, customer_id AS partner_id, first_ar - open_ar AS spent
    FROM offsets WHERE refusal IS NULL
    UNION ALL
    SELECT *, 'AP', supplier_id, first_ap - open_ap FROM offsets WHERE refusal IS NULL
),
allocations AS (
    SELECT l.*, invoice_id,
           least(spent + netted_amount, amount_ahead + remaining_amount) AS reached,
           reached - greatest(spent, amount_ahead) AS amount_paid,
           amount_ahead + remaining_amount - reached AS remaining_after
    FROM legs l JOIN queue USING (side, partner_id)
    WHERE amount_paid > 0
),
received AS (
    SELECT side, invoice_id, sum(amount_paid)::DECIMAL(18, 2) AS netted_amount,
           count(*) AS payment_count
    FROM allocations
    GROUP BY ALL
)
