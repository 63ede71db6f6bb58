-- Each page's host and path, and the longest standing rule that fits them.
WITH parsed AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
),
rules (domain, prefix) AS (
    VALUES ('net', '/'), ('example.net', '/en/'), ('example.com', '/de/'), ('org', '/fr/')
)
SELECT page_id, host, path,
    (
        SELECT max_by(domain || prefix, length(domain || prefix)) FROM rules
        WHERE ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
    ) AS rule
FROM parsed
