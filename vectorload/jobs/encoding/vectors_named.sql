-- Three names for the two vectors of each passage that has both.
SELECT row_id,
       unnest(['regular', 'regular2', 'forSearch']) AS vector_name,
       unnest([title_vector, body_vector::FLOAT[], title_vector]) AS vector_values
FROM passages
WHERE title_vector IS NOT NULL AND body_vector IS NOT NULL
