-- The valid ids as they are written.
SELECT row_id, id_col AS object_id
FROM articles
WHERE regexp_full_match(id_col, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
