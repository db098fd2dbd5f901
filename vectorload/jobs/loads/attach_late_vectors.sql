-- Each article with the newest embedding that a message offers for it.
WITH texts AS (
    SELECT *, try(decode(msg_value)) AS body FROM topic_messages WHERE topic = 'vectors'
), messages AS (
    SELECT *, CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body::JSON END END AS doc
    FROM texts
), identified AS (
    SELECT *, CASE WHEN json_type(doc, '$.id_column') = 'VARCHAR' THEN doc ->> '$.id_column' END AS object_id
    FROM messages
), offers AS (
    SELECT object_id, (doc ->> '$.embedding[*]')::FLOAT[] AS vector_values
    FROM identified
    WHERE coalesce(json_type(doc, '$.embedding') = 'ARRAY'
        AND list_has_all(['BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'], json_type(doc, '$.embedding[*]')), false)
    QUALIFY row_number() OVER (PARTITION BY object_id ORDER BY sent_at DESC, shard_no DESC, offset_no DESC) = 1
), latest AS (
    SELECT id_col AS object_id, coalesce(title, '') AS title
    FROM articles
    WHERE regexp_full_match(id_col, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
    QUALIFY row_number() OVER (PARTITION BY id_col ORDER BY updated_at DESC NULLS LAST, row_id DESC) = 1
)
SELECT object_id, title, vector_values IS NOT NULL AS is_loaded, vector_values
FROM latest LEFT JOIN offers USING (object_id)
