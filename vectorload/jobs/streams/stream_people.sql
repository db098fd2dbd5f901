-- The newest message of each person.
WITH texts AS (
    SELECT *, try(decode(msg_value)) AS body FROM topic_messages WHERE topic = 'people'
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
), people AS (
    SELECT *, [p FOR p IN json_extract(doc, '$.phoneNumbers[*]') IF json_type(p) = 'OBJECT'] AS phones FROM winners
)
SELECT object_id,
       coalesce(CASE WHEN json_type(doc, '$.firstName') = 'VARCHAR' THEN doc ->> '$.firstName' END, '') AS first_name,
       coalesce(CASE WHEN json_type(doc, '$.lastName') = 'VARCHAR' THEN doc ->> '$.lastName' END, '') AS last_name,
       coalesce(CASE WHEN json_type(doc, '$.profession') = 'VARCHAR' THEN doc ->> '$.profession' END, '') AS profession,
       coalesce(CASE WHEN json_type(doc, '$.isAlive') = 'BOOLEAN' THEN (doc ->> '$.isAlive')::BOOLEAN END, false) AS is_alive,
       [CASE WHEN json_type(e) = 'VARCHAR' THEN e ->> '$' ELSE '' END FOR e IN coalesce(doc -> '$.description[*]', [])] AS description,
       coalesce(json_type(doc, '$.address') = 'OBJECT', false) AS has_address,
       CASE WHEN json_type(doc, '$.address.city') = 'VARCHAR' THEN doc ->> '$.address.city' END AS address_city,
       CASE WHEN json_type(doc, '$.address.state') = 'VARCHAR' THEN doc ->> '$.address.state' END AS address_state,
       CASE WHEN json_type(doc, '$.address.country') = 'VARCHAR' THEN doc ->> '$.address.country' END AS address_country,
       CASE WHEN json_type(doc, '$.address.zipcode') LIKE '%BIGINT' THEN try_cast(doc ->> '$.address.zipcode' AS INT) END AS address_zipcode,
       [CASE WHEN json_type(p, '$.number') = 'VARCHAR' THEN p ->> '$.number' END FOR p IN phones] AS phone_numbers,
       [CASE WHEN json_type(p, '$.country') = 'VARCHAR' THEN p ->> '$.country' END FOR p IN phones] AS phone_countries
FROM people
