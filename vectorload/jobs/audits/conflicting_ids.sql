-- The ids whose rows differ in spelling, tenant or content.
WITH revisions AS (
    SELECT *, rank() OVER (PARTITION BY lower(id_col) ORDER BY updated_at DESC NULLS LAST) = 1 AS is_latest
    FROM articles
    WHERE regexp_full_match(id_col, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
)
SELECT lower(id_col) AS folded_id,
       count(DISTINCT row_id) AS row_count,
       count(DISTINCT id_col) AS spelling_count,
       count(DISTINCT [tenant_name]) AS tenant_count,
       count(DISTINCT [title, content]) AS version_count,
       count(DISTINCT [title, content]) FILTER (is_latest) > 1 AS is_tied
FROM revisions
GROUP BY folded_id
HAVING greatest(spelling_count, tenant_count, version_count) > 1
