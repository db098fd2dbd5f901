-- Each readable file's key paths against those of its class.
WITH RECURSIVE listed AS (
    SELECT *,
           CASE WHEN json_valid(file_text) THEN
               CASE json_type(file_text) WHEN 'OBJECT' THEN [file_text::JSON] WHEN 'ARRAY' THEN file_text -> '$[*]' END
           END AS docs
    FROM json_files
    WHERE folder_name IN ('books', 'authors')
), readable AS (
    SELECT * FROM listed WHERE len([d FOR d IN docs IF json_type(d) <> 'OBJECT']) = 0
), nodes AS (
    SELECT file_id, NULL::VARCHAR AS path, unnest(docs) AS node FROM readable
    UNION ALL
    SELECT file_id,
           CASE WHEN json_type(node) = 'OBJECT' THEN concat_ws('.', nodes.path, lower(child.key)) ELSE nodes.path END,
           child.value
    FROM nodes, json_each(node) AS child
    WHERE json_type(node) IN ('OBJECT', 'ARRAY')
), paths AS (
    SELECT file_id, list(DISTINCT path) AS found FROM nodes WHERE path IS NOT NULL GROUP BY file_id
), compared AS (
    SELECT file_id,
           coalesce(found, []) AS found,
           CASE folder_name
               WHEN 'books' THEN ['title', 'author', 'author.age', 'author.name',
                                  'author.name.firstname', 'author.name.lastname']
               ELSE ['genre', 'authors', 'authors.firstname', 'authors.lastname',
                     'authors.isalive', 'authors.age']
           END AS expected
    FROM readable LEFT JOIN paths USING (file_id)
)
SELECT file_id,
       list_sort([p FOR p IN found IF NOT list_contains(expected, p)]) AS extra_columns,
       list_sort([p FOR p IN expected IF NOT list_contains(found, p)]) AS missing_columns,
       len(extra_columns) + len(missing_columns) = 0 AS is_accepted
FROM compared
