-- The passages that have all their vectors, under ids made from their row_id.
SELECT regexp_replace(md5('Passage:' || row_id), '(.{8})(.{4})(.{4})(.{4})(.{12})', '\1-\2-\3-\4-\5') AS object_id,
       coalesce(title, '') AS title,
       title_vector AS regular_values,
       [CASE WHEN abs(x) > 3.4028235677973366e38 AND NOT isnan(x) THEN (sign(x) * 'inf'::FLOAT)::FLOAT ELSE x::FLOAT END
        FOR x IN body_vector] AS regular2_values,
       [len(v)::INTEGER FOR v IN token_vectors] AS multi_lengths,
       flatten(token_vectors) AS multi_values
FROM passages
WHERE title_vector IS NOT NULL AND body_vector IS NOT NULL AND len([v FOR v IN token_vectors IF v IS NULL]) = 0
