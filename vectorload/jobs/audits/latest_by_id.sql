-- The newest message of each key.
SELECT topic, msg_key, shard_no, offset_no, sent_at,
       octet_length(msg_value)::INT AS value_bytes,
       count(*) OVER (PARTITION BY topic, msg_key) - 1 AS replaced_count
FROM topic_messages
WHERE msg_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY topic, msg_key ORDER BY sent_at DESC, shard_no DESC, offset_no DESC) = 1
