-- The streamed articles, without their generated ids.
SELECT coalesce(title, '') AS title,
       coalesce(content, '') AS content,
       coalesce(word_count, 0)::INT AS word_count,
       [coalesce(k, '') FOR k IN coalesce(keywords, [])] AS keywords,
       coalesce(is_public, false) AS is_public
FROM articles
WHERE coalesce(word_count, 0) BETWEEN -2147483648 AND 2147483647
