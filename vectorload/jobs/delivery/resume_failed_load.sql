-- The loadable articles that the send log does not acknowledge.
WITH loaded AS (
    SELECT *
    FROM articles
    WHERE regexp_full_match(id_col, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
      AND embedding IS NOT NULL
      AND coalesce(word_count, 0) BETWEEN -2147483648 AND 2147483647
    QUALIFY row_number() OVER (PARTITION BY tenant_name, id_col ORDER BY updated_at DESC NULLS LAST, row_id DESC) = 1
), sent AS (
    SELECT tenant_name, object_id, count(*) AS sends, bool_or(outcome = 'ok') AS is_acknowledged
    FROM (SELECT DISTINCT * FROM send_log WHERE class_name = 'Article')
    GROUP BY ALL
)
SELECT l.tenant_name, id_col AS object_id, row_id, coalesce(title, '') AS title,
       coalesce(sends, 0) AS earlier_sends
FROM loaded l LEFT JOIN sent s ON s.tenant_name IS NOT DISTINCT FROM l.tenant_name AND s.object_id = l.id_col
WHERE is_acknowledged IS NOT TRUE
