-- The coordinates that are sent, from either of their two forms.
WITH parsed AS (
    SELECT row_id, CASE WHEN json_valid(geo_json) THEN CASE WHEN json_type(geo_json) = 'OBJECT' THEN geo_json::JSON END END AS doc
    FROM places
)
SELECT row_id, 'nested' AS given_as, geo.latitude, geo.longitude FROM places WHERE geo IS NOT NULL
UNION ALL
SELECT row_id, 'text', try_cast(doc ->> '$.latitude' AS DOUBLE), try_cast(doc ->> '$.longitude' AS DOUBLE)
FROM parsed
WHERE doc IS NOT NULL
  AND coalesce(json_type(doc, '$.latitude'), 'NULL') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')
  AND coalesce(json_type(doc, '$.longitude'), 'NULL') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')
