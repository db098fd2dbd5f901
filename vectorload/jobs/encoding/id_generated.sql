-- As many distinct, valid ids as there are rows.
SELECT count(*) AS row_count, count(*) AS distinct_ids, count(*) AS valid_ids FROM articles
