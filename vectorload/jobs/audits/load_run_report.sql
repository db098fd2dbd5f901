-- Requests and objects per run and class.
SELECT run_id,
       class_name,
       count(DISTINCT request) AS request_count,
       count(DISTINCT request) FILTER (outcome = 'request_error') AS failed_requests,
       count(*) AS send_count,
       count(DISTINCT identity) AS object_count,
       count(DISTINCT identity) FILTER (outcome = 'ok') AS delivered_count,
       delivered_count - count(DISTINCT identity) FILTER (outcome = 'ok' AND attempt_no = 1) AS rescued_count,
       object_count - delivered_count AS failed_count,
       min(logged_at) AS started_at,
       max(logged_at) AS ended_at
FROM (
    SELECT DISTINCT *, [task_no, batch_no, attempt_no] AS request, [tenant_name, object_id] AS identity
    FROM send_log
)
GROUP BY run_id, class_name
