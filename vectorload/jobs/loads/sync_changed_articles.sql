-- How each article differs between the source and the target.
WITH loaded AS (
    SELECT *
    FROM articles
    WHERE regexp_full_match(id_col, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
      AND embedding IS NOT NULL
      AND coalesce(word_count, 0) BETWEEN -2147483648 AND 2147483647
    QUALIFY row_number() OVER (PARTITION BY tenant_name, id_col ORDER BY updated_at DESC NULLS LAST, row_id DESC) = 1
), stored AS (
    SELECT *, CASE WHEN json_valid(properties_json) THEN CASE WHEN json_type(properties_json) = 'OBJECT' THEN properties_json::JSON END END AS doc
    FROM stored_objects
    WHERE class_name = 'Article'
)
SELECT coalesce(l.tenant_name, s.tenant_name) AS tenant_name,
       coalesce(l.id_col, s.object_id) AS object_id,
       CASE WHEN s.object_id IS NULL THEN 'new'
            WHEN l.id_col IS NULL THEN 'orphan'
            WHEN coalesce(title, '') = CASE WHEN json_type(doc, '$.title') = 'VARCHAR' THEN doc ->> '$.title' END
             AND coalesce(content, '') = CASE WHEN json_type(doc, '$.content') = 'VARCHAR' THEN doc ->> '$.content' END
             AND coalesce(word_count, 0) = CASE WHEN json_type(doc, '$.word_count') LIKE '%BIGINT' THEN try_cast(doc ->> '$.word_count' AS INT) END
             AND embedding IS NOT DISTINCT FROM stored_vector THEN 'unchanged'
            ELSE 'changed' END AS sync_state
FROM loaded l FULL JOIN stored s ON s.tenant_name IS NOT DISTINCT FROM l.tenant_name AND s.object_id = l.id_col
