-- The movies of all good CSV lines, without their generated ids.
WITH split AS (
    SELECT *,
           regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",\r\n]*),){17}') AS has_shape,
           [CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
            FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS f
    FROM movie_lines
    WHERE line_no > 1
), judged AS (
    SELECT *,
           CASE WHEN coalesce(line_text, '') = '' THEN 'blank'
                WHEN NOT has_shape THEN 'bad_shape'
                WHEN NOT list_bool_and([regexp_full_match(n, '(-?[0-9]+(\.[0-9]+)?)?')
                                        FOR n IN [f[1], f[11], f[12], f[13]]]) THEN 'bad_number'
           END AS reason
    FROM split
)
SELECT coalesce(try_cast(f[1] AS DOUBLE), 0) AS movie_id,
       f[2] AS url,
       lower(f[3]) AS title,
       f[4] AS poster_link,
       f[5] AS genres,
       lower(f[6]) AS actors,
       lower(f[7]) AS director,
       f[8] AS description,
       f[9] AS date_published,
       f[10] AS keywords,
       coalesce(try_cast(f[11] AS DOUBLE), 0) AS worst_rating,
       coalesce(try_cast(f[12] AS DOUBLE), 0) AS best_rating,
       coalesce(try_cast(f[13] AS DOUBLE), 0) AS rating_value,
       f[14] AS review_author,
       f[15] AS review_body,
       f[16] AS review_date,
       f[17] AS duration
FROM judged
WHERE reason IS NULL
