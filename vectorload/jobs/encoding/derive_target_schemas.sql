-- Each reachable property's type, written out by listing its descendants in order.
WITH RECURSIVE typed AS (
    SELECT *,
           CASE data_types[1] WHEN 'object' THEN '>' WHEN 'object[]' THEN '>>' ELSE '' END AS closing,
           CASE data_types[1]
               WHEN 'object' THEN 'struct<' WHEN 'object[]' THEN 'array<struct<'
               WHEN 'int' THEN 'int' WHEN 'int[]' THEN 'array<int>'
               WHEN 'number' THEN 'double' WHEN 'number[]' THEN 'array<double>'
               WHEN 'boolean' THEN 'boolean' WHEN 'boolean[]' THEN 'array<boolean>'
               WHEN 'date' THEN 'date' WHEN 'date[]' THEN 'array<date>'
               WHEN 'text[]' THEN 'array<string>' WHEN 'string[]' THEN 'array<string>'
               ELSE 'string' END AS opening,
           row_number() OVER (PARTITION BY parent_id ORDER BY ordinal_no, property_id) AS place
    FROM class_properties
), tree AS (
    SELECT *, property_name AS path, [place] AS places, [property_id] AS owners FROM typed WHERE parent_id IS NULL
    UNION ALL
    SELECT child.*, path || '.' || child.property_name, places || [child.place], owners || [child.property_id]
    FROM tree JOIN typed AS child ON child.parent_id = tree.property_id
    WHERE tree.closing <> ''
), pieces AS (
    SELECT unnest(owners[:-2]) AS owner, places,
           CASE WHEN place > 1 THEN ',' ELSE '' END || property_name || ':' || opening AS piece
    FROM tree
    UNION ALL
    SELECT unnest(owners[:-2]), places || [9223372036854775807], closing FROM tree
), fields AS (
    SELECT owner, string_agg(piece, '' ORDER BY places) AS listed FROM pieces GROUP BY owner
)
SELECT property_id, class_name, path AS property_path, len(places)::INT AS depth_no,
       opening || coalesce(listed, '') || closing AS column_type
FROM tree LEFT JOIN fields ON owner = property_id
