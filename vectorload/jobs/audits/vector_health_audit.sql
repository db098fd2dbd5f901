-- Vectors per source and length.
WITH vectors(source_name, v) AS (
    SELECT 'embedding', embedding::DOUBLE[] FROM articles
    UNION ALL SELECT 'title_vector', title_vector FROM passages
    UNION ALL SELECT 'body_vector', body_vector FROM passages
    UNION ALL SELECT 'token_vectors', unnest(token_vectors) FROM passages
    UNION ALL SELECT 'patch_vectors', unnest(patch_vectors) FROM passages
), counted AS (
    SELECT source_name,
           coalesce(len(v), -1)::INT AS vector_length,
           count(*) AS vector_count,
           count(*) FILTER (len([x FOR x IN v IF x IS NULL OR NOT isfinite(x)]) > 0) AS broken_count,
           count(*) FILTER (len(v) > 0 AND len([x FOR x IN v IF x = 0]) = len(v)) AS zero_count
    FROM vectors
    GROUP BY ALL
)
SELECT *,
       vector_length > 0 AND row_number() OVER (
           PARTITION BY source_name, vector_length > 0 ORDER BY vector_count DESC, vector_length
       ) = 1 AS is_usual
FROM counted
