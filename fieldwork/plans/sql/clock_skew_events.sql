WITH s AS (SELECT log_id, min(logged_at) AS started_at FROM task_log WHERE status = 2 AND message = 'task has started' GROUP BY log_id)
SELECT e.event_no, e.log_id, e.status, e.logged_at, s.started_at FROM task_log e JOIN s USING (log_id) WHERE e.logged_at < s.started_at
