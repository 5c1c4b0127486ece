WITH docs AS (
    SELECT number, doc_id, regexp_extract_all(text, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM ${lowered_documents}
), placed AS (
    SELECT number, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS start FROM docs
), places AS (
    SELECT number, start, word || ' ' || lead(word) OVER reading AS two,
           two || ' ' || lead(word, 2) OVER reading AS three,
           CASE WHEN two = 'cc by' THEN 'cc-by'
                WHEN three = 'general public license' THEN 'gpl'
                WHEN three = 'all rights reserved' THEN 'reserved' END AS label
    FROM placed
    WINDOW reading AS (PARTITION BY number ORDER BY start)
    QUALIFY label IS NOT NULL
)
SELECT doc_id, len(words) AS n_words, count(start) AS n_base, min(start) AS first_word,
       max(start) AS last_word, coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM docs LEFT JOIN places USING (number)
GROUP BY number, doc_id, len(words)
