-- What each payload says. The spelling of the payload itself is free.
SELECT row_id,
       id_col AS object_id,
       coalesce(title, '') AS sent_title,
       [coalesce(k, '') FOR k IN coalesce(keywords, [])] AS sent_keywords,
       strftime(coalesce(published_on, DATE '1970-01-01'), '%Y-%m-%d') || 'T00:00:00Z' AS sent_published_on,
       embedding AS sent_vector
FROM articles
WHERE id_col IS NOT NULL AND NOT len([x FOR x IN embedding IF x IS NULL OR NOT isfinite(x)]) > 0
