-- The ids that fail a strict load.
SELECT id_col, count(*) AS row_count, min(row_id) AS first_row_id
FROM articles
WHERE id_col IS NULL OR NOT regexp_full_match(id_col, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
GROUP BY id_col
