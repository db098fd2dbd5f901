SELECT tenant_name, id_col AS object_id, row_id, coalesce(title, '') AS title
FROM articles
WHERE regexp_full_match(id_col, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
QUALIFY row_number() OVER (PARTITION BY tenant_name, id_col ORDER BY row_id DESC) = 1
