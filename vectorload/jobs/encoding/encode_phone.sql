-- Each key of each JSON phone value.
WITH parsed AS (
    SELECT row_id, CASE WHEN json_valid(phone_json) THEN CASE WHEN json_type(phone_json) = 'OBJECT' THEN phone_json::JSON END END AS doc
    FROM places
)
SELECT row_id,
       field.key AS field_name,
       CASE field.type WHEN 'VARCHAR' THEN 'text' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
                       WHEN 'ARRAY' THEN 'nested' WHEN 'OBJECT' THEN 'nested' ELSE 'number' END AS value_kind,
       CASE WHEN value_kind = 'text' THEN field.value ->> '$' END AS text_value,
       CASE WHEN value_kind = 'number' THEN (field.value ->> '$')::DOUBLE END AS number_value,
       CASE WHEN value_kind = 'boolean' THEN (field.value ->> '$')::BOOLEAN END AS bool_value
FROM parsed, json_each(doc) AS field
WHERE len(json_keys(doc)) = list_unique(json_keys(doc))
