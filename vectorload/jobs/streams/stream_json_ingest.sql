-- Each game message as a typed row.
WITH texts AS (
    SELECT *, try(decode(msg_value)) AS body FROM topic_messages WHERE topic = 'games'
), messages AS (
    SELECT *, CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body::JSON END END AS doc
    FROM texts
)
SELECT shard_no,
       offset_no,
       CASE WHEN json_type(doc, '$.moneyline') = 'VARCHAR' THEN doc ->> '$.moneyline' END AS moneyline,
       CASE WHEN json_type(doc, '$.current_period') = 'VARCHAR' THEN doc ->> '$.current_period' END AS current_period,
       CASE WHEN json_type(doc, '$.is_live') = 'BOOLEAN' THEN (doc ->> '$.is_live')::BOOLEAN END AS is_live,
       CASE WHEN json_type(doc, '$.plays') = 'ARRAY' THEN
           [CASE WHEN json_type(e) = 'VARCHAR' THEN e ->> '$' END FOR e IN json_extract(doc, '$.plays[*]')]
       END AS plays,
       CASE WHEN json_type(doc, '$.scores') = 'ARRAY' THEN
           [CASE WHEN json_type(e) = 'VARCHAR' THEN e ->> '$' END FOR e IN json_extract(doc, '$.scores[*]')]
       END AS scores,
       CASE WHEN json_type(doc, '$.teams') = 'ARRAY' THEN
           [CASE WHEN json_type(e) = 'VARCHAR' THEN e ->> '$' END FOR e IN json_extract(doc, '$.teams[*]')]
       END AS teams,
       CASE WHEN json_type(doc, '$.id_column') = 'VARCHAR' THEN doc ->> '$.id_column' END AS id_column
FROM messages
