WITH runs AS (
  SELECT log_id,
         arg_min(task_id, event_no) FILTER (WHERE task_id IS NOT NULL) AS task_id,
         min(logged_at) FILTER (WHERE status = 2 AND message = 'task has started') AS started_at,
         arg_max_null(status, event_no) AS status, arg_max_null(message, event_no) AS message, arg_max_null(logged_at, event_no) AS last_logged_at,
         count(*) AS events
  FROM task_log GROUP BY log_id
)
SELECT task_id, count(*) AS closed_runs,
       avg(epoch(last_logged_at) - epoch(started_at)) AS mean_seconds,
       CAST(max(epoch(last_logged_at) - epoch(started_at)) AS DOUBLE) AS max_seconds,
       count(*) FILTER (WHERE status = 3) / count(*) AS failure_share
FROM runs WHERE started_at IS NOT NULL AND task_id IS NOT NULL AND status IN (1, 3) GROUP BY task_id
