-- Every vector in the two lists of each passage that lacks none.
WITH lists AS (
    SELECT row_id, unnest(['multi', 'multi2']) AS vector_name, unnest([token_vectors, patch_vectors]) AS listed
    FROM passages
    WHERE len([v FOR v IN token_vectors IF v IS NULL]) = 0
      AND len([v FOR v IN patch_vectors IF v IS NULL]) = 0
)
SELECT row_id, vector_name, unnest(range(len(listed)))::INT AS vector_no, unnest(listed) AS vector_values
FROM lists
