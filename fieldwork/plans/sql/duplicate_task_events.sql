SELECT min(event_no) AS first_event_no, log_id, status, logged_at, count(*) AS copies FROM task_log GROUP BY log_id, task_id, status, message, logged_at HAVING count(*) >= 2
