-- Each article's identity and faults.
SELECT row_id,
       'Article' AS class_name,
       tenant_name,
       id_col AS object_id,
       ['title', 'content', 'word_count'] AS property_names,
       len(embedding)::INT AS vector_length,
       [fault FOR fault IN [
           CASE WHEN embedding IS NULL THEN 'embedding: null_vector' END,
           CASE WHEN id_col IS NULL THEN 'id_col: null_id'
                WHEN NOT regexp_full_match(id_col, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}') THEN 'id_col: invalid_id' END,
           CASE WHEN NOT coalesce(word_count, 0) BETWEEN -2147483648 AND 2147483647 THEN 'word_count: out_of_range' END
       ] IF fault IS NOT NULL] AS faults
FROM articles
