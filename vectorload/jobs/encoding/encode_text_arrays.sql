-- Text lists without nulls.
SELECT row_id, [coalesce(k, '') FOR k IN coalesce(keywords, [])] AS keywords
FROM articles
