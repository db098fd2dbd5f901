-- What becomes of each tenant's rows.
WITH judged AS (
    SELECT *,
           coalesce(regexp_full_match(id_col, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
               AND embedding IS NOT NULL
               AND coalesce(word_count, 0) BETWEEN -2147483648 AND 2147483647
               AND tenant_name <> '', false) AS fits
    FROM articles
), ranked AS (
    SELECT *,
           fits AND row_number() OVER (
               PARTITION BY tenant_name, id_col, fits ORDER BY updated_at DESC NULLS LAST, row_id DESC
           ) = 1 AS wins
    FROM judged
)
SELECT tenant_name,
       count(*) AS input_rows,
       count(*) FILTER (NOT fits) AS rejected_rows,
       count(*) FILTER (fits AND NOT wins) AS replaced_rows,
       count(*) FILTER (wins) AS object_count,
       coalesce(sum(word_count) FILTER (wins), 0)::BIGINT AS total_words
FROM ranked
GROUP BY tenant_name
