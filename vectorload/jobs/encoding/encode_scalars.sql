-- Scalars with their nulls defaulted.
SELECT row_id,
       coalesce(title, '') AS title,
       coalesce(is_public, false) AS is_public,
       coalesce(page_count, 0)::INT AS page_count,
       coalesce(price, 0) AS price
FROM articles
