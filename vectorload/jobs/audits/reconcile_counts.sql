-- Source ids against stored articles, per tenant.
WITH both_sides AS (
    SELECT tenant_name, id_col, true AS in_source FROM articles
    UNION ALL
    SELECT tenant_name, NULL, false FROM stored_objects WHERE class_name = 'Article'
)
SELECT tenant_name,
       count(*) FILTER (in_source) AS source_rows,
       count(DISTINCT id_col) FILTER (regexp_full_match(id_col, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')) AS source_ids,
       count(*) FILTER (NOT in_source) AS stored_count,
       source_ids - stored_count AS missing_count,
       missing_count = 0 AS is_complete
FROM both_sides
GROUP BY tenant_name
