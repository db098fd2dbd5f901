-- Each bulletin under the version 5 UUID of its position.
WITH texts AS (
    SELECT *, try(decode(msg_value)) AS body FROM topic_messages WHERE topic = 'bulletins'
), messages AS (
    SELECT *, CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body::JSON END END AS doc
    FROM texts
), hashed AS (
    SELECT *,
           sha1(unhex('6ba7b8119dad11d180b400c04fd430c8') || encode('bulletins/' || shard_no || '/' || offset_no)) AS h
    FROM messages
)
SELECT concat_ws('-', h[1:8], h[9:12], '5' || h[14:16],
                 '89ab'[(strpos('0123456789abcdef', h[17]) - 1) % 4 + 1] || h[18:20], h[21:32]) AS object_id,
       shard_no,
       offset_no,
       coalesce(CASE WHEN json_type(doc, '$.title') = 'VARCHAR' THEN doc ->> '$.title' END, '') AS title
FROM hashed
