-- Per property, its nulls and the values that equal its default.
WITH properties(property_name) AS (
    VALUES ('title'), ('content'), ('word_count'), ('price'), ('is_public'), ('published_on'), ('keywords')
), compared(property_name, is_default, null_elements) AS (
    SELECT 'title', title = '', 0 FROM articles
    UNION ALL SELECT 'content', content = '', 0 FROM articles
    UNION ALL SELECT 'word_count', word_count = 0, 0 FROM articles
    UNION ALL SELECT 'price', price = 0, 0 FROM articles
    UNION ALL SELECT 'is_public', NOT is_public, 0 FROM articles
    UNION ALL SELECT 'published_on', published_on = DATE '1970-01-01', 0 FROM articles
    UNION ALL SELECT 'keywords', len(keywords) = 0, coalesce(len([k FOR k IN keywords IF k IS NULL]), 0) FROM articles
)
SELECT property_name,
       count(null_elements) AS row_count,
       count(null_elements) - count(is_default) AS defaulted_count,
       count(*) FILTER (is_default) AS lookalike_count,
       coalesce(sum(null_elements), 0)::BIGINT AS null_element_count
FROM properties LEFT JOIN compared USING (property_name)
GROUP BY property_name
