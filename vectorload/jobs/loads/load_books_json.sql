-- The books of all readable files, without their generated ids.
WITH listed AS (
    SELECT *,
           CASE WHEN json_valid(file_text) THEN
               CASE json_type(file_text) WHEN 'OBJECT' THEN [file_text::JSON] WHEN 'ARRAY' THEN file_text -> '$[*]' END
           END AS docs
    FROM json_files
    WHERE folder_name = 'books'
), readable AS (
    SELECT * FROM listed WHERE len([d FOR d IN docs IF json_type(d) <> 'OBJECT']) = 0
)
SELECT coalesce(CASE WHEN json_type(doc, '$.title') = 'VARCHAR' THEN doc ->> '$.title' END, '') AS title,
       coalesce(json_type(doc, '$.author') = 'OBJECT', false) AS has_author,
       coalesce(json_type(doc, '$.author.name') = 'OBJECT', false) AS has_name,
       CASE WHEN json_type(doc, '$.author.name.firstName') = 'VARCHAR' THEN doc ->> '$.author.name.firstName' END AS first_name,
       CASE WHEN json_type(doc, '$.author.name.lastName') = 'VARCHAR' THEN doc ->> '$.author.name.lastName' END AS last_name,
       CASE WHEN json_type(doc, '$.author.age') LIKE '%BIGINT' THEN try_cast(doc ->> '$.author.age' AS INT) END AS age
FROM (SELECT unnest(docs) AS doc FROM readable)
