-- Every bulletin but the first of its tenant and content.
WITH stored AS (
    SELECT *, CASE WHEN json_valid(properties_json) THEN CASE WHEN json_type(properties_json) = 'OBJECT' THEN properties_json::JSON END END AS doc
    FROM stored_objects
    WHERE class_name = 'Bulletin'
), read AS (
    SELECT tenant_name, object_id, stored_at,
           CASE WHEN json_type(doc, '$.title') = 'VARCHAR' THEN doc ->> '$.title' END AS title,
           CASE WHEN json_type(doc, '$.byline') = 'VARCHAR' THEN doc ->> '$.byline' END AS byline,
           CASE WHEN json_type(doc, '$.keywords') = 'ARRAY' THEN
               [CASE WHEN json_type(e) = 'VARCHAR' THEN e ->> '$' END FOR e IN json_extract(doc, '$.keywords[*]')]
           END AS keywords,
           CASE WHEN json_type(doc, '$.isUrgent') = 'BOOLEAN' THEN (doc ->> '$.isUrgent')::BOOLEAN END AS is_urgent,
           CASE WHEN json_type(doc, '$.views') LIKE '%BIGINT' THEN try_cast(doc ->> '$.views' AS INT) END AS views,
           CASE WHEN json_type(doc, '$.score') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (doc ->> '$.score')::DOUBLE END AS score
    FROM stored
    WHERE doc IS NOT NULL
)
SELECT tenant_name,
       object_id,
       first_value(object_id) OVER (copies ORDER BY stored_at, object_id) AS kept_id,
       count(*) OVER copies AS copy_count
FROM read
WINDOW copies AS (PARTITION BY tenant_name, title, byline, keywords, is_urgent, views, score)
QUALIFY object_id <> kept_id
