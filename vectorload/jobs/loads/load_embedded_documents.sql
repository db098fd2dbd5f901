-- The documents that have an embedding, under their hashed ids.
SELECT regexp_replace(md5('Document:' || doc_id), '(.{8})(.{4})(.{4})(.{4})', '\1-\2-\3-\4-') AS object_id,
       doc_id,
       coalesce(text, '') AS text,
       coalesce(lang, '') AS lang,
       coalesce(source, '') AS source,
       coalesce(n_chars, 0)::INT AS n_chars,
       coalesce(quality, 0) AS quality,
       embedding AS vector_values
FROM documents
LEFT JOIN labels USING (doc_id)
JOIN embeddings ON vec_id = doc_id
WHERE embedding IS NOT NULL AND coalesce(n_chars, 0) BETWEEN -2147483648 AND 2147483647
