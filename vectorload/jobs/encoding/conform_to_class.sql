-- Articles in the order and types of their class, then vector and id.
SELECT row_id, title, content, try_cast(word_count AS INT) AS word_count, keywords, is_public, price,
       published_on, embedding, id_col
FROM articles
