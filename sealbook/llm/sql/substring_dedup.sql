WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
tokens AS (
    SELECT doc_id, unnest(range(len(words))) AS place, unnest(words) AS word FROM texts
),
windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead AS size
    FROM tokens
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
),
judged AS (
    SELECT doc_id, place, word, size = 35 AND count(*) OVER (PARTITION BY passage) > 1 AS repeats
    FROM windows
),
marked AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS goes
    FROM judged
)
SELECT doc_id,
       count(word) AS n_words,
       count(word) FILTER (goes) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM texts
LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
