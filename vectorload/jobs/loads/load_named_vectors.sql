-- Both named vectors of each passage that has both.
WITH loaded AS (
    SELECT * REPLACE (coalesce(title, '') AS title)
    FROM passages
    WHERE title_vector IS NOT NULL AND body_vector IS NOT NULL
)
SELECT row_id, 'regular' AS vector_name, title, title_vector AS vector_values FROM loaded
UNION ALL
SELECT row_id, 'regular2', title, body_vector::FLOAT[] FROM loaded
