-- Sends, retries and errors per class and hour.
SELECT class_name,
       date_trunc('hour', logged_at) AS hour_start,
       count(*) AS send_count,
       count(*) FILTER (attempt_no > 1) AS retry_count,
       count(*) FILTER (outcome = 'ok') AS ok_count,
       count(*) FILTER (outcome = 'request_error') AS request_errors,
       count(*) FILTER (outcome NOT IN ('ok', 'request_error')) AS object_errors
FROM (SELECT DISTINCT * FROM send_log)
GROUP BY ALL
