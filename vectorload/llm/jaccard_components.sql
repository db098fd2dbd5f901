WITH RECURSIVE docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+'
           ) AS words
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc,
           concat_ws(' ', word, lead(word) OVER later, lead(word, 2) OVER later, lead(word, 3) OVER later) AS shingle
    FROM (SELECT doc, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs)
    WINDOW later AS (PARTITION BY doc ORDER BY place)
    QUALIFY place = 1 OR lead(word, 3) OVER later IS NOT NULL
), sizes AS MATERIALIZED (
    SELECT doc, doc_id, count(shingle) AS n FROM docs LEFT JOIN shingles USING (doc) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT a, b
    FROM (
        SELECT x.doc AS a, y.doc AS b, count(*) AS common
        FROM shingles x JOIN shingles y USING (shingle)
        GROUP BY ALL
    )
    JOIN sizes sa ON sa.doc = a
    JOIN sizes sb ON sb.doc = b
    WHERE 100 * common >= 85 * (sa.n + sb.n - common)
), reached(doc, other) AS (
    SELECT doc, doc FROM docs
    UNION
    SELECT doc, b FROM reached JOIN links ON other = a
)
SELECT own.doc_id, own.n AS n_shingles, min(linked.doc_id) AS component_id, count(*) AS component_size
FROM reached
JOIN sizes own USING (doc)
JOIN sizes linked ON linked.doc = other
GROUP BY own.doc, own.doc_id, own.n
