-- The messages of the keyed topics that cannot be loaded, and why.
WITH texts AS (
    SELECT *, try(decode(msg_value)) AS body FROM topic_messages WHERE topic IN ('games', 'people', 'vectors')
), messages AS (
    SELECT *, CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body::JSON END END AS doc
    FROM texts
), identified AS (
    SELECT *, CASE WHEN json_type(doc, '$.id_column') = 'VARCHAR' THEN doc ->> '$.id_column' END AS object_id
    FROM messages
)
SELECT topic,
       shard_no,
       offset_no,
       CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'no_value'
            WHEN doc IS NULL THEN 'not_an_object'
            WHEN object_id IS NULL THEN 'no_id'
            WHEN NOT regexp_full_match(object_id, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}') THEN 'bad_id'
            WHEN topic = 'vectors' AND NOT coalesce(json_type(doc, '$.embedding') = 'ARRAY'
                AND list_has_all(['BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'], json_type(doc, '$.embedding[*]')), false)
                THEN 'no_vector'
       END AS reason,
       sent_at,
       octet_length(msg_value)::INT AS value_bytes
FROM identified
WHERE reason IS NOT NULL
