WITH docs AS (
    SELECT doc_id, regexp_extract_all(lower(coalesce(text, '')), '[\p{L}\p{M}\p{N}]+') AS words FROM documents
), items AS (
    SELECT row_number() OVER (ORDER BY item_id, text) AS item,
           regexp_extract_all(lower(coalesce(text, '')), '[\p{L}\p{M}\p{N}]+') AS words,
           least(len(words), 5) AS width
    FROM (SELECT DISTINCT item_id, text FROM benchmark)
), wanted AS (
    SELECT *, count(*) OVER (PARTITION BY item) AS size
    FROM (
        SELECT DISTINCT item,
               unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS shingle
        FROM items WHERE width > 0
    )
), widths AS (
    SELECT doc_id, words, unnest((SELECT list(DISTINCT width) FROM items WHERE width > 0)) AS width FROM docs
), present AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS shingle
    FROM widths
), matches AS (
    SELECT doc_id, item, count(*) / size AS containment
    FROM present JOIN wanted USING (shingle)
    GROUP BY doc_id, item, size
    HAVING 5 * count(*) >= 4 * size
)
SELECT doc_id, count(item) > 0 AS contaminated, count(item) AS n_items, coalesce(max(containment), 0) AS containment
FROM docs LEFT JOIN matches USING (doc_id)
GROUP BY doc_id
