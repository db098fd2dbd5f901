-- Each column that would fail a write.
WITH json_texts AS (
    SELECT row_id, 'geo_json' AS column_name, geo_json AS body FROM places
    UNION ALL
    SELECT row_id, 'phone_json', phone_json FROM places
), parsed AS (
    SELECT *, CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body::JSON END END AS doc,
           coalesce(len(json_keys(doc)) = list_unique(json_keys(doc)), false) AS is_sound
    FROM json_texts
    WHERE NOT regexp_full_match(coalesce(body, ''), '[ \t\r\n]*')
)
SELECT 'articles' AS source_table, row_id, 'id_col' AS column_name, 'null_id' AS reason
FROM articles WHERE id_col IS NULL
UNION SELECT 'articles', row_id, 'id_col', 'bad_id' FROM articles
      WHERE NOT regexp_full_match(id_col, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
UNION SELECT 'articles', row_id, 'word_count', 'int_overflow' FROM articles
      WHERE word_count NOT BETWEEN -2147483648 AND 2147483647
UNION SELECT 'articles', row_id, 'embedding', 'null_vector' FROM articles WHERE embedding IS NULL
UNION SELECT 'passages', row_id, 'title_vector', 'null_vector' FROM passages WHERE title_vector IS NULL
UNION SELECT 'passages', row_id, 'body_vector', 'null_vector' FROM passages WHERE body_vector IS NULL
UNION SELECT 'passages', row_id, 'token_vectors', 'null_multi_vector' FROM passages
      WHERE token_vectors IS NULL OR len([v FOR v IN token_vectors IF v IS NULL]) > 0
UNION SELECT 'passages', row_id, 'patch_vectors', 'null_multi_vector' FROM passages
      WHERE patch_vectors IS NULL OR len([v FOR v IN patch_vectors IF v IS NULL]) > 0
UNION SELECT 'places', row_id, column_name, 'bad_json' FROM parsed WHERE NOT is_sound
UNION SELECT 'places', row_id, column_name, 'bad_coordinate' FROM parsed
      WHERE is_sound AND column_name = 'geo_json'
        AND (json_type(doc, '$.latitude') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')
             OR json_type(doc, '$.longitude') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'))
