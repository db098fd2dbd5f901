-- The errors of last attempts.
SELECT class_name, outcome, error_text,
       count(DISTINCT [tenant_name, object_id]) AS object_count,
       count(DISTINCT run_id) AS run_count,
       min(object_id) AS first_object_id,
       max(logged_at) AS last_logged_at
FROM send_log
WHERE attempt_no >= 3 AND outcome <> 'ok'
GROUP BY ALL
