-- Each bulletin's properties, without its generated id.
WITH texts AS (
    SELECT *, try(decode(msg_value)) AS body FROM topic_messages WHERE topic = 'bulletins'
), messages AS (
    SELECT *, CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body::JSON END END AS doc
    FROM texts
)
SELECT shard_no,
       offset_no,
       coalesce(CASE WHEN json_type(doc, '$.title') = 'VARCHAR' THEN doc ->> '$.title' END, '') AS title,
       coalesce(CASE WHEN json_type(doc, '$.byline') = 'VARCHAR' THEN doc ->> '$.byline' END, '') AS byline,
       [CASE WHEN json_type(e) = 'VARCHAR' THEN e ->> '$' ELSE '' END FOR e IN coalesce(doc -> '$.keywords[*]', [])] AS keywords,
       coalesce(CASE WHEN json_type(doc, '$.isUrgent') = 'BOOLEAN' THEN (doc ->> '$.isUrgent')::BOOLEAN END, false) AS is_urgent,
       coalesce(CASE WHEN json_type(doc, '$.views') LIKE '%BIGINT' THEN try_cast(doc ->> '$.views' AS INT) END, 0) AS views,
       coalesce(CASE WHEN json_type(doc, '$.score') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (doc ->> '$.score')::DOUBLE END, 0) AS score
FROM messages
