-- The latest title of each id under each of the two tenants.
WITH writes AS (
    SELECT 'tenant_a' AS tenant, * FROM articles
    UNION ALL
    SELECT 'tenant_b', * FROM articles WHERE is_public
)
SELECT tenant AS tenant_name, id_col AS object_id, coalesce(title, '') AS title
FROM writes
WHERE regexp_full_match(id_col, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
QUALIFY row_number() OVER (PARTITION BY tenant, id_col ORDER BY updated_at DESC NULLS LAST, row_id DESC) = 1
