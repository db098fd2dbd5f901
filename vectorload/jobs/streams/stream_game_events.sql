-- The newest message of each game.
WITH texts AS (
    SELECT *, try(decode(msg_value)) AS body FROM topic_messages WHERE topic = 'games'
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
    QUALIFY row_number() OVER (PARTITION BY object_id ORDER BY sent_at DESC, shard_no DESC, offset_no DESC) = 1
)
SELECT object_id,
       coalesce(CASE WHEN json_type(doc, '$.moneyline') = 'VARCHAR' THEN doc ->> '$.moneyline' END, '') AS moneyline,
       coalesce(CASE WHEN json_type(doc, '$.current_period') = 'VARCHAR' THEN doc ->> '$.current_period' END, '') AS current_period,
       coalesce(CASE WHEN json_type(doc, '$.is_live') = 'BOOLEAN' THEN (doc ->> '$.is_live')::BOOLEAN END, false) AS is_live,
       [CASE WHEN json_type(e) = 'VARCHAR' THEN e ->> '$' ELSE '' END FOR e IN coalesce(doc -> '$.plays[*]', [])] AS plays,
       [CASE WHEN json_type(e) = 'VARCHAR' THEN e ->> '$' ELSE '' END FOR e IN coalesce(doc -> '$.scores[*]', [])] AS scores,
       [CASE WHEN json_type(e) = 'VARCHAR' THEN e ->> '$' ELSE '' END FOR e IN coalesce(doc -> '$.teams[*]', [])] AS teams
FROM winners
