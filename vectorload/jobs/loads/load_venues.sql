-- The places whose JSON texts are blank or sound.
WITH parsed AS (
    SELECT *,
           CASE WHEN json_valid(geo_json) THEN CASE WHEN json_type(geo_json) = 'OBJECT' THEN geo_json::JSON END END AS point,
           CASE WHEN json_valid(phone_json) THEN CASE WHEN json_type(phone_json) = 'OBJECT' THEN phone_json::JSON END END AS phone
    FROM places
)
SELECT row_id,
       coalesce(title, '') AS title,
       try_cast(point ->> '$.latitude' AS DOUBLE) AS latitude,
       try_cast(point ->> '$.longitude' AS DOUBLE) AS longitude,
       phone ->> '$.input' AS phone_input,
       coalesce(to_base64(photo), photo_base64, '') AS photo,
       len([i FOR i IN details.inspections IF i IS NOT NULL])::INT AS inspection_count
FROM parsed
WHERE (point IS NOT NULL OR regexp_full_match(coalesce(geo_json, ''), '[ \t\r\n]*'))
  AND (phone IS NOT NULL OR regexp_full_match(coalesce(phone_json, ''), '[ \t\r\n]*'))
  AND coalesce(json_type(point, '$.latitude'), 'NULL') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')
  AND coalesce(json_type(point, '$.longitude'), 'NULL') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')
