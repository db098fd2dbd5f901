-- The fields in which messages differ from their class.
WITH texts AS (
    SELECT *, try(decode(msg_value)) AS body FROM topic_messages
), messages AS (
    SELECT *, CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body::JSON END END AS doc
    FROM texts
), routes(topic, class_name) AS (
    VALUES ('bulletins', 'Bulletin'), ('games', 'Game'), ('people', 'Person'), ('vectors', 'OwnVector')
), wanted AS (
    SELECT topic, property_name AS field_name, coalesce(data_types[1], 'text') AS class_type
    FROM class_properties JOIN routes USING (class_name)
    WHERE parent_id IS NULL
    QUALIFY row_number() OVER (PARTITION BY topic, property_name ORDER BY property_id) = 1
), problems AS (
    SELECT topic, sent_at, field_name, 'absent' AS problem
    FROM messages JOIN wanted USING (topic)
    WHERE NOT list_contains(json_keys(doc), field_name)
    UNION ALL
    SELECT topic, sent_at, field_name,
           CASE WHEN class_type IS NULL THEN 'unknown'
                WHEN kind <> 'NULL' AND NOT CASE
                    WHEN class_type = 'int' THEN kind LIKE '%BIGINT' AND try_cast(literal AS INT) IS NOT NULL
                    WHEN class_type = 'number' THEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                    WHEN class_type IN ('boolean', 'object') THEN kind = upper(class_type)
                    WHEN class_type LIKE '%[]' THEN kind = 'ARRAY'
                    ELSE kind = 'VARCHAR' END THEN 'mistyped' END
    FROM (
        SELECT topic, sent_at, field.key AS field_name, field.type AS kind, field.value::VARCHAR AS literal
        FROM messages JOIN routes USING (topic), json_each(doc) AS field
    ) LEFT JOIN wanted USING (topic, field_name)
)
SELECT topic, field_name, problem, count(*) AS message_count, min(sent_at) AS first_seen, max(sent_at) AS last_seen
FROM problems
WHERE problem IS NOT NULL AND field_name NOT IN ('id_column', 'embedding')
GROUP BY ALL
