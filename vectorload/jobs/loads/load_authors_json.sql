-- The author lists of all readable files, without their generated ids.
WITH listed AS (
    SELECT *,
           CASE WHEN json_valid(file_text) THEN
               CASE json_type(file_text) WHEN 'OBJECT' THEN [file_text::JSON] WHEN 'ARRAY' THEN file_text -> '$[*]' END
           END AS docs
    FROM json_files
    WHERE folder_name = 'authors'
), readable AS (
    SELECT * FROM listed WHERE len([d FOR d IN docs IF json_type(d) <> 'OBJECT']) = 0
), lists AS (
    SELECT doc, [a FOR a IN json_extract(doc, '$.authors[*]') IF json_type(a) = 'OBJECT'] AS authors
    FROM (SELECT unnest(docs) AS doc FROM readable)
)
SELECT coalesce(CASE WHEN json_type(doc, '$.genre') = 'VARCHAR' THEN doc ->> '$.genre' END, '') AS genre,
       [CASE WHEN json_type(a, '$.firstName') = 'VARCHAR' THEN a ->> '$.firstName' END FOR a IN authors] AS first_names,
       [CASE WHEN json_type(a, '$.lastName') = 'VARCHAR' THEN a ->> '$.lastName' END FOR a IN authors] AS last_names,
       [CASE WHEN json_type(a, '$.isAlive') = 'BOOLEAN' THEN (a ->> '$.isAlive')::BOOLEAN END FOR a IN authors] AS alive_flags,
       [CASE WHEN json_type(a, '$.age') LIKE '%BIGINT' THEN try_cast(a ->> '$.age' AS INT) END FOR a IN authors] AS ages
FROM lists
