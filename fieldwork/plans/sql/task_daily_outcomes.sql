WITH runs AS (
  SELECT log_id,
         arg_min(task_id, event_no) FILTER (WHERE task_id IS NOT NULL) AS task_id,
         min(logged_at) FILTER (WHERE status = 2 AND message = 'task has started') AS started_at,
         arg_max_null(status, event_no) AS status, arg_max_null(message, event_no) AS message, arg_max_null(logged_at, event_no) AS last_logged_at,
         count(*) AS events
  FROM task_log GROUP BY log_id
)
SELECT task_id, CAST(started_at AS DATE) AS day, count(*) AS runs,
       count(*) FILTER (WHERE status = 1) AS succeeded, count(*) FILTER (WHERE status = 3) AS failed,
       count(*) FILTER (WHERE status = 2) AS open, count(*) FILTER (WHERE status IS NULL OR status NOT IN (1, 2, 3)) AS other
FROM runs WHERE started_at IS NOT NULL AND task_id IS NOT NULL GROUP BY ALL
