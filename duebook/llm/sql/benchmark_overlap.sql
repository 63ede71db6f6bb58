-- Each document's words inside benchmark windows, by joining all phrases of all window lengths.
WITH texts AS (
    SELECT row_number() OVER () AS n, is_item, id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark
    )
),
sizes AS (SELECT DISTINCT least(len(words), 10) AS size FROM texts WHERE is_item AND len(words) > 0),
phrases AS (
    SELECT n, is_item, id, size, unnest(range(1, len(words) - size + 2)) AS start,
        unnest([words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS phrase
    FROM texts JOIN sizes ON NOT is_item OR size = least(len(words), 10)
),
hits AS (
    SELECT doc.n, item.id::VARCHAR AS item, unnest(range(doc.start, doc.start + doc.size)) AS place
    FROM phrases AS doc JOIN phrases AS item USING (phrase)
    WHERE item.is_item AND NOT doc.is_item
),
found AS (
    SELECT n, count(DISTINCT place) AS places, count(DISTINCT item) AS items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hits GROUP BY n
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(places, 0) AS n_hit,
    coalesce(items, 0) AS n_items, sha256(coalesce(listed, '')) AS items_sha256,
    n_hit > 0 AS contaminated
FROM texts LEFT JOIN found USING (n)
WHERE NOT is_item
