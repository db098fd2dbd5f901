WITH versions AS (
    SELECT tenant_name, object_id, NULL::BIGINT AS row_id, stored_vector AS vector_values
    FROM stored_objects
    WHERE class_name = 'Article'
    UNION ALL
    SELECT tenant_name, id_col, row_id, embedding
    FROM articles
    WHERE embedding IS NOT NULL
        AND regexp_full_match(id_col, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
    QUALIFY row_number() OVER (PARTITION BY row_id) = 1
)
SELECT tenant_name, object_id, count(*) OVER one_object AS version_count, row_id, vector_values
FROM versions
WHERE object_id IN (SELECT object_id FROM versions GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 10)
WINDOW one_object AS (PARTITION BY tenant_name, object_id)
QUALIFY row_number() OVER (one_object ORDER BY row_id DESC NULLS LAST) = 1
