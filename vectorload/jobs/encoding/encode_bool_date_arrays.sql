-- Boolean and date lists without nulls.
SELECT row_id,
       [coalesce(x, false) FOR x IN coalesce(review_flags, [])] AS review_flags,
       [strftime(coalesce(x, DATE '1970-01-01'), '%Y-%m-%d') || 'T00:00:00Z'
        FOR x IN coalesce(review_dates, [])] AS review_dates
FROM articles
