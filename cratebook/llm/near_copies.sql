WITH RECURSIVE split AS (
    SELECT number, doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words
    FROM ${lowered_documents}
), placed AS (
    SELECT number, len(words) AS length, unnest(words) AS word, generate_subscripts(words, 1) AS start
    FROM split
), shingles AS (
    SELECT DISTINCT number, concat_ws(' ', word, lead(word) OVER reading, lead(word, 2) OVER reading) AS shingle
    FROM placed
    WINDOW reading AS (PARTITION BY number ORDER BY start)
    QUALIFY start <= greatest(length - 2, 1)
), sets AS (
    SELECT number, doc_id, count(shingle) AS size FROM split LEFT JOIN shingles USING (number) GROUP BY ALL
), shared AS (
    SELECT a.number AS one, b.number AS other, count(*) AS overlap
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT one, other FROM shared JOIN sets a ON a.number = one JOIN sets b ON b.number = other
    WHERE 100 * overlap >= 90 * (a.size + b.size - overlap)
), reached(number, origin, doc_id) AS (
    SELECT number, number, doc_id FROM sets
    UNION
    SELECT other, origin, doc_id FROM reached JOIN links ON number = one
)
SELECT sets.doc_id, size AS n_shingles, min(reached.doc_id) AS component_id,
       count(*) AS component_size, min(origin) = number AS kept
FROM sets JOIN reached USING (number)
GROUP BY number, sets.doc_id, size
