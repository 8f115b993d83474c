WITH runs AS (
  SELECT log_id,
         arg_min(task_id, event_no) FILTER (WHERE task_id IS NOT NULL) AS task_id,
         min(logged_at) FILTER (WHERE status = 2 AND message = 'task has started') AS started_at,
         arg_max_null(status, event_no) AS status, arg_max_null(message, event_no) AS message, arg_max_null(logged_at, event_no) AS last_logged_at,
         count(*) AS events
  FROM task_log GROUP BY log_id
),
days AS (SELECT CAST(unnest(generate_series(DATE '2023-11-20', DATE '2024-03-01', INTERVAL 1 DAY)) AS DATE) AS day),
perday AS (
  SELECT task_id, CAST(started_at AS DATE) AS day, count(*) AS runs,
         arg_max_null(status, (started_at, log_id)) AS latest_status, arg_max(log_id, (started_at, log_id)) AS log_id
  FROM runs WHERE started_at IS NOT NULL AND task_id IS NOT NULL GROUP BY ALL
),
tasks AS (SELECT DISTINCT task_id FROM task_rules)
SELECT t.task_id, d.day, CAST(coalesce(p.latest_status, -1) AS INTEGER) AS latest_status, p.log_id, coalesce(p.runs, 0) AS runs
FROM tasks t, days d LEFT JOIN perday p ON p.task_id = t.task_id AND p.day = d.day
