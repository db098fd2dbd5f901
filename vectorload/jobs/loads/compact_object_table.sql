WITH versions AS (
    SELECT class_name, tenant_name, object_id, NULL::BIGINT AS row_id, NULL::VARCHAR AS title,
        NULL::VARCHAR AS content, properties_json AS kept_json, stored_vector AS vector_values
    FROM stored_objects
    UNION ALL
    SELECT 'Article', tenant_name, id_col, row_id, coalesce(title, ''),
        coalesce(content, ''), NULL, embedding
    FROM articles
    WHERE embedding IS NOT NULL
        AND regexp_full_match(id_col, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
    QUALIFY row_number() OVER (PARTITION BY row_id) = 1
)
SELECT class_name, tenant_name, object_id, count(*) OVER one_object - 1 AS dropped_versions,
    row_id, title, content, kept_json, vector_values
FROM versions
WINDOW one_object AS (PARTITION BY class_name, tenant_name, object_id)
QUALIFY row_number() OVER (one_object ORDER BY row_id DESC NULLS LAST) = 1
