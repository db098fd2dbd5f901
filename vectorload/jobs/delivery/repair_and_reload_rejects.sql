-- What becomes of each row with a bad id.
WITH rejects AS (
    SELECT DISTINCT row_id, id_col, updated_at,
           regexp_replace(regexp_replace(id_col, '[ \t\r\n{}-]', '', 'g'), '^urn:uuid:', '') AS digits
    FROM articles
    WHERE id_col IS NULL OR NOT regexp_full_match(id_col, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
), repaired AS (
    SELECT *,
           CASE WHEN regexp_full_match(digits, '[0-9a-fA-F]{32}')
                THEN regexp_replace(lower(digits), '(.{8})(.{4})(.{4})(.{4})', '\1-\2-\3-\4-') END AS repaired_id
    FROM rejects
)
SELECT row_id,
       id_col,
       repaired_id,
       CASE WHEN repaired_id IS NULL THEN 'unrepairable'
            WHEN repaired_id IN (SELECT id_col FROM articles) THEN 'taken'
            WHEN row_number() OVER (PARTITION BY repaired_id ORDER BY updated_at DESC NULLS LAST, row_id DESC) = 1
                THEN 'reloaded'
            ELSE 'replaced' END AS repair_state
FROM repaired
