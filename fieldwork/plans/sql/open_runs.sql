WITH runs AS (
  SELECT log_id,
         arg_min(task_id, event_no) FILTER (WHERE task_id IS NOT NULL) AS task_id,
         min(logged_at) FILTER (WHERE status = 2 AND message = 'task has started') AS started_at,
         arg_max_null(status, event_no) AS status, arg_max_null(message, event_no) AS message, arg_max_null(logged_at, event_no) AS last_logged_at,
         count(*) AS events
  FROM task_log GROUP BY log_id
)
SELECT log_id, task_id, started_at, last_logged_at, events FROM runs WHERE status = 2 AND started_at IS NOT NULL
