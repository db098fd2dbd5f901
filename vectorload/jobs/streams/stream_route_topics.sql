-- What becomes of each topic's messages.
WITH texts AS (
    SELECT *, try(decode(msg_value)) AS body FROM topic_messages
), messages AS (
    SELECT *, CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body::JSON END END AS doc
    FROM texts
), identified AS (
    SELECT *, CASE WHEN json_type(doc, '$.id_column') = 'VARCHAR' THEN doc ->> '$.id_column' END AS object_id
    FROM messages
), judged AS (
    SELECT *,
           coalesce(regexp_full_match(object_id, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}'), false) AS has_id,
           coalesce(json_type(doc, '$.embedding') = 'ARRAY'
               AND list_has_all(['BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'], json_type(doc, '$.embedding[*]')), false) AS has_vector,
           topic = 'bulletins'
               OR topic IN ('games', 'people') AND has_id
               OR topic = 'vectors' AND has_id AND has_vector AS is_taken
    FROM identified
)
SELECT topic,
       CASE topic WHEN 'bulletins' THEN 'Bulletin' WHEN 'games' THEN 'Game'
                  WHEN 'people' THEN 'Person' WHEN 'vectors' THEN 'OwnVector' END AS class_name,
       count(*) AS message_count,
       count(*) FILTER (NOT is_taken) AS rejected_count,
       CASE topic WHEN 'bulletins' THEN count(*) ELSE count(DISTINCT object_id) FILTER (is_taken) END AS object_count
FROM judged
GROUP BY topic
