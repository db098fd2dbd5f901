-- The newest message with an embedding of each id.
WITH texts AS (
    SELECT *, try(decode(msg_value)) AS body FROM topic_messages WHERE topic = 'vectors'
), messages AS (
    SELECT *, CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body::JSON END END AS doc
    FROM texts
), identified AS (
    SELECT *, CASE WHEN json_type(doc, '$.id_column') = 'VARCHAR' THEN doc ->> '$.id_column' END AS object_id
    FROM messages
), winners AS (
    SELECT *
    FROM identified
    WHERE regexp_full_match(object_id, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
      AND coalesce(json_type(doc, '$.embedding') = 'ARRAY'
        AND list_has_all(['BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'], json_type(doc, '$.embedding[*]')), false)
    QUALIFY row_number() OVER (PARTITION BY object_id ORDER BY sent_at DESC, shard_no DESC, offset_no DESC) = 1
)
SELECT object_id,
       coalesce(CASE WHEN json_type(doc, '$.title') = 'VARCHAR' THEN doc ->> '$.title' END, '') AS title,
       (doc ->> '$.embedding[*]')::FLOAT[] AS vector_values
FROM winners
