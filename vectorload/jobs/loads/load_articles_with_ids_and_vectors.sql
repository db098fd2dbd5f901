-- The latest loadable revision of each article id.
WITH loaded AS (
    SELECT *
    FROM articles
    WHERE regexp_full_match(id_col, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
      AND embedding IS NOT NULL
      AND coalesce(word_count, 0) BETWEEN -2147483648 AND 2147483647
    QUALIFY row_number() OVER (PARTITION BY id_col ORDER BY updated_at DESC NULLS LAST, row_id DESC) = 1
)
SELECT id_col AS object_id,
       coalesce(title, '') AS title,
       coalesce(content, '') AS content,
       coalesce(word_count, 0)::INT AS word_count,
       embedding AS vector_values
FROM loaded
