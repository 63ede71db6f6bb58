-- The word, symbol, line and repetition counts of each document, by listing all 8-word windows.
WITH docs AS (
    SELECT row_number() OVER () AS n, doc_id, coalesce(text, '') AS text,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(coalesce(text, ''), chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
windows AS (
    SELECT n, unnest(range(1, len(words) - 6)) AS start,
        unnest([words[i:i + 7] FOR i IN range(1, len(words) - 6)]) AS phrase
    FROM docs
),
covered AS (
    SELECT n, count(DISTINCT place) AS words
    FROM (
        SELECT n, unnest(range(start, start + 8)) AS place
        FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY n, phrase) > 1)
    )
    GROUP BY n
)
SELECT doc_id,
    len(docs.words) AS n_words,
    length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(covered.words, 0) AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM docs LEFT JOIN covered USING (n)
