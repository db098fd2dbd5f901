-- Dates as midnight UTC text.
SELECT row_id, strftime(coalesce(published_on, DATE '1970-01-01'), '%Y-%m-%d') || 'T00:00:00Z' AS published_on
FROM articles
