WITH docs AS (
    SELECT number, doc_id, regexp_extract_all(text, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM ${lowered_documents}
), items AS (
    SELECT item_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM benchmark
), windows AS (
    SELECT item_id, least(len(words), 10) AS size,
           unnest([array_to_string(words[i:i + 9], ' ') FOR i IN range(1, greatest(len(words) - 8, 2))]) AS phrase
    FROM items WHERE len(words) > 0
), placed AS (
    SELECT number, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM docs
), runs AS (
    SELECT number, start,
           list(word) OVER (PARTITION BY number ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM placed
), passages AS (
    SELECT number, start, array_to_string(run[:size], ' ') AS phrase
    FROM runs, (SELECT DISTINCT size FROM windows)
), hits AS (
    SELECT number, count(DISTINCT place) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS items
    FROM (SELECT number, item_id, unnest(range(start, start + size)) AS place
          FROM passages JOIN windows USING (phrase))
    GROUP BY number
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (number)
