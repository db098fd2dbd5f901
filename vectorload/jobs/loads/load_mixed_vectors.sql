-- Every single vector of each passage that lacks none.
WITH loaded AS (
    SELECT * REPLACE (coalesce(title, '') AS title)
    FROM passages
    WHERE title_vector IS NOT NULL
      AND body_vector IS NOT NULL
      AND len([v FOR v IN token_vectors IF v IS NULL]) = 0
      AND len([v FOR v IN patch_vectors IF v IS NULL]) = 0
), lists AS (
    SELECT row_id, title, 'regular' AS vector_name, false AS is_multi, [title_vector] AS listed FROM loaded
    UNION ALL
    SELECT row_id, title, 'regular2', false, [body_vector::FLOAT[]] FROM loaded
    UNION ALL
    SELECT row_id, title, 'multi', true, token_vectors FROM loaded
    UNION ALL
    SELECT row_id, title, 'multi2', true, patch_vectors FROM loaded
)
SELECT row_id, vector_name, unnest(range(len(listed)))::INT AS vector_no, is_multi, title,
       unnest(listed) AS vector_values
FROM lists
