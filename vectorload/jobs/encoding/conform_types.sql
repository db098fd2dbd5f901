-- The articles' figures as 32-bit integers and 64-bit numbers.
SELECT row_id,
       stars::INT AS stars,
       page_count::INT AS page_count,
       try_cast(word_count AS INT) AS word_count,
       NOT coalesce(articles.word_count, 0) BETWEEN -2147483648 AND 2147483647 AS overflowed,
       rating::DOUBLE AS rating,
       price
FROM articles
