-- The stored articles that have a valid id and a vector, in the slimmer class.
WITH stored AS (
    SELECT *, CASE WHEN json_valid(properties_json) THEN CASE WHEN json_type(properties_json) = 'OBJECT' THEN properties_json::JSON END END AS doc
    FROM stored_objects
    WHERE class_name = 'Article'
)
SELECT tenant_name,
       object_id,
       coalesce(CASE WHEN json_type(doc, '$.title') = 'VARCHAR' THEN doc ->> '$.title' END, '') AS title,
       coalesce(CASE WHEN json_type(doc, '$.word_count') LIKE '%BIGINT' THEN try_cast(doc ->> '$.word_count' AS INT) END, 0) AS word_count,
       'regular' AS vector_name,
       stored_vector AS vector_values
FROM stored
WHERE stored_vector IS NOT NULL
  AND regexp_full_match(object_id, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
