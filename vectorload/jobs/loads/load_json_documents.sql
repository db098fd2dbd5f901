-- The documents of each class's readable files, and the number of its other files.
WITH listed AS (
    SELECT CASE folder_name WHEN 'books' THEN 'Book' ELSE 'AuthorList' END AS class_name,
           CASE WHEN json_valid(file_text) THEN
               CASE json_type(file_text) WHEN 'OBJECT' THEN [file_text::JSON] WHEN 'ARRAY' THEN file_text -> '$[*]' END
           END AS docs,
           coalesce(len([d FOR d IN docs IF json_type(d) <> 'OBJECT']) = 0, false) AS is_readable
    FROM json_files
    WHERE folder_name IN ('books', 'authors')
)
SELECT class_name,
       coalesce(sum(len(docs)) FILTER (is_readable), 0)::BIGINT AS object_count,
       count(*) FILTER (NOT is_readable) AS skipped_files
FROM listed
GROUP BY class_name
HAVING object_count + skipped_files > 0
