-- The baseline over whole words. The empty token is the end mark; the lattice's score is left out.
-- DuckDB has no CRC-32, so the caller supplies the function crc32.
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id,
           coalesce(crc32(doc_id::VARCHAR) % 7 = 2, false) AS held_out,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), tokens AS MATERIALIZED (
    SELECT doc, doc_id, held_out,
           unnest(list_append(regexp_extract_all(text, '[^\x20\x09-\x0D]+'), '')) AS token
    FROM docs
), counts AS MATERIALIZED (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       sum(log10((coalesce(c, 0) + 1) / (n + v + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc, doc_id, held_out, n
