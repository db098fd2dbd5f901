-- The stored articles after the loadable ones have replaced or joined them.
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
SELECT l.tenant_name,
       l.id_col AS object_id,
       CASE WHEN s.object_id IS NULL THEN 'inserted' ELSE 'replaced' END AS change_kind,
       coalesce(title, '') AS title,
       coalesce(content, '') AS content,
       coalesce(word_count, 0)::INT AS word_count,
       embedding AS vector_values
FROM loaded l LEFT JOIN stored s ON s.tenant_name IS NOT DISTINCT FROM l.tenant_name AND s.object_id = l.id_col
UNION ALL
SELECT s.tenant_name,
       s.object_id,
       'kept',
       CASE WHEN json_type(doc, '$.title') = 'VARCHAR' THEN doc ->> '$.title' END,
       CASE WHEN json_type(doc, '$.content') = 'VARCHAR' THEN doc ->> '$.content' END,
       CASE WHEN json_type(doc, '$.word_count') LIKE '%BIGINT' THEN try_cast(doc ->> '$.word_count' AS INT) END,
       stored_vector
FROM stored s ANTI JOIN loaded l ON s.tenant_name IS NOT DISTINCT FROM l.tenant_name AND s.object_id = l.id_col
