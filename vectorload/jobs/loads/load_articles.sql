-- The objects of the basic load, without their generated ids.
SELECT coalesce(title, '') AS title,
       coalesce(content, '') AS content,
       coalesce(word_count, 0)::INT AS word_count,
       [coalesce(k, '') FOR k IN coalesce(keywords, [])] AS keywords,
       coalesce(is_public, false) AS is_public,
       coalesce(price, 0) AS price,
       strftime(coalesce(published_on, DATE '1970-01-01'), '%Y-%m-%d') || 'T00:00:00Z' AS published_on
FROM articles
WHERE coalesce(word_count, 0) BETWEEN -2147483648 AND 2147483647
