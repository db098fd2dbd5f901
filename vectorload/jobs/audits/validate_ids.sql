-- The verdict on each article's id.
SELECT row_id,
       id_col,
       CASE WHEN id_col IS NULL THEN 'missing'
            WHEN regexp_full_match(id_col, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}') THEN 'ok'
            ELSE 'malformed' END AS verdict
FROM articles
