-- The status and coordinates of each JSON geo value.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(geo_json) THEN CASE WHEN json_type(geo_json) = 'OBJECT' THEN geo_json::JSON END END AS doc
    FROM places
)
SELECT row_id,
       CASE WHEN regexp_full_match(coalesce(geo_json, ''), '[ \t\r\n]*') THEN 'omitted'
            WHEN doc IS NULL
              OR len(json_keys(doc)) > list_unique(json_keys(doc))
              OR json_type(doc, '$.latitude') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')
              OR json_type(doc, '$.longitude') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL') THEN 'malformed'
            ELSE 'ok' END AS geo_status,
       CASE WHEN geo_status = 'ok' THEN (doc ->> '$.latitude')::DOUBLE END AS latitude,
       CASE WHEN geo_status = 'ok' THEN (doc ->> '$.longitude')::DOUBLE END AS longitude
FROM parsed
