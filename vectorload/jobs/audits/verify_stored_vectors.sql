-- Each stored vector against that of its article's latest revision.
WITH supplied AS (
    SELECT * FROM articles WHERE embedding IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY tenant_name, id_col ORDER BY updated_at DESC NULLS LAST, row_id DESC) = 1
)
SELECT s.tenant_name,
       object_id,
       CASE WHEN stored_vector IS NULL THEN 'no_vector'
            WHEN len(stored_vector) <> len(embedding) THEN 'other_length'
            WHEN len([x FOR x IN embedding || stored_vector IF x IS NULL OR NOT isfinite(x)]) > 0 THEN 'broken'
            WHEN embedding = stored_vector THEN 'equal'
            ELSE 'different' END AS verdict,
       CASE verdict
           WHEN 'equal' THEN 0
           WHEN 'different' THEN list_max([abs(p[1]::DOUBLE - p[2]::DOUBLE) FOR p IN list_zip(embedding, stored_vector)])
       END AS max_difference
FROM supplied l JOIN stored_objects s
  ON s.class_name = 'Article' AND s.tenant_name IS NOT DISTINCT FROM l.tenant_name AND s.object_id = l.id_col
