-- The objects on which the send log and the export disagree.
WITH logged AS (
    SELECT class_name, tenant_name, object_id,
           bool_or(outcome = 'ok') AS is_acknowledged,
           max(logged_at) AS last_logged_at
    FROM send_log
    GROUP BY ALL
)
SELECT coalesce(l.class_name, s.class_name) AS class_name,
       coalesce(l.tenant_name, s.tenant_name) AS tenant_name,
       coalesce(l.object_id, s.object_id) AS object_id,
       CASE WHEN is_acknowledged IS NULL THEN 'unlogged'
            WHEN is_acknowledged AND stored_at IS NULL THEN 'lost'
            WHEN NOT is_acknowledged AND stored_at IS NOT NULL THEN 'unacknowledged' END AS finding,
       last_logged_at,
       stored_at
FROM logged l FULL JOIN stored_objects s
  ON l.class_name = s.class_name AND l.tenant_name IS NOT DISTINCT FROM s.tenant_name AND l.object_id = s.object_id
WHERE finding IS NOT NULL
