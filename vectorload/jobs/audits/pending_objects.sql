-- The objects that no receipt acknowledges.
SELECT class_name, tenant_name, object_id,
       count(*) OVER same_object AS send_count,
       count(DISTINCT run_id) OVER same_object AS run_count,
       outcome AS last_outcome,
       error_text AS last_error,
       logged_at AS last_logged_at
FROM (SELECT DISTINCT * FROM send_log)
WINDOW same_object AS (PARTITION BY class_name, tenant_name, object_id)
QUALIFY NOT bool_or(outcome = 'ok') OVER same_object
    AND row_number() OVER (
        same_object ORDER BY logged_at DESC, run_id DESC, task_no DESC, batch_no DESC, attempt_no DESC
    ) = 1
