-- DuckDB writes 1.0E7 as 10000000.0 and 1.5E-5 as 1.5e-05, so such prices are respelled.
WITH spelled AS (
    SELECT *, trim(replace(regexp_extract(price::VARCHAR, '[0-9.]+'), '.', ''), '0') AS digits
    FROM articles
    WHERE rating IS NULL OR try_cast(trunc(rating::DOUBLE) AS INTEGER) IS NOT NULL
)
SELECT
    unnest(['load', 'stream', 'format', 'stream_format']) AS write_path,
    row_id::VARCHAR AS row_id,
    coalesce(is_public::VARCHAR, '') AS is_public,
    CASE
        WHEN price IS NULL THEN ''
        WHEN isnan(price) THEN 'NaN'
        WHEN isinf(price) THEN replace(price::VARCHAR, 'inf', 'Infinity')
        WHEN price = 0 OR abs(price) >= 1e-3 AND abs(price) < 1e7 THEN price::VARCHAR
        ELSE if(price < 0, '-', '') || digits[1] || '.' || coalesce(nullif(digits[2:], ''), '0')
            || 'E' || split_part(printf('%.14e', price), 'e', 2)::INTEGER
    END AS price,
    coalesce(published_on::VARCHAR, '') AS published_on,
    coalesce(updated_at::VARCHAR, '') AS updated_at,
    coalesce(updated_at::DATE, DATE '1970-01-01') || 'T00:00:00Z' AS updated_on,
    coalesce(stars, 0)::INTEGER AS stars,
    coalesce(trunc(rating::DOUBLE), 0)::INTEGER AS rating,
    coalesce(word_count, 0)::DOUBLE AS word_count,
    coalesce([coalesce(views, 0) FOR views IN daily_views], [])::DOUBLE[] AS daily_views
FROM spelled
