-- Number and integer lists without nulls.
SELECT row_id,
       [coalesce(x, 0) FOR x IN coalesce(scores, [])] AS scores,
       [coalesce(x, 0) FOR x IN coalesce(daily_views, [])] AS daily_views
FROM articles
