-- The bad CSV lines and the first thing that is wrong with each.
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
SELECT file_id, line_no, reason, line_text
FROM judged
WHERE reason IS NOT NULL
