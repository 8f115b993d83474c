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
rules AS (SELECT DISTINCT gate, rule, task_id, allowed FROM task_rules),
bad AS (SELECT DISTINCT gate FROM rules, unnest(allowed) AS u(v) WHERE v NOT IN (-1, 1, 2, 3)),
checks AS (
  SELECT r.gate, d.day, r.rule, list_contains(r.allowed, coalesce(p.latest_status, -1)) AS ok
  FROM rules r, days d LEFT JOIN perday p ON p.task_id = r.task_id AND p.day = d.day
  WHERE r.gate NOT IN (SELECT gate FROM bad)
),
gates AS (
  SELECT gate, day, bool_and(ok) AS passed, list_sort(list_distinct(list(rule) FILTER (WHERE NOT ok))) AS failing_rules
  FROM checks GROUP BY gate, day
)
SELECT gate, day, (day IN (SELECT holiday FROM holiday_calendar) OR dayofweek(day) IN (0, 6)) AS skipped,
       CASE WHEN NOT (day IN (SELECT holiday FROM holiday_calendar) OR dayofweek(day) IN (0, 6)) THEN passed END AS passed,
       coalesce(CASE WHEN NOT (day IN (SELECT holiday FROM holiday_calendar) OR dayofweek(day) IN (0, 6)) THEN passed END, FALSE) AS run
FROM gates
