WITH d AS (SELECT DISTINCT CAST(logged_at AS DATE) AS day FROM task_log)
SELECT day, day IN (SELECT holiday FROM holiday_calendar) AS is_holiday, dayofweek(day) IN (0, 6) AS is_weekend,
       day IN (SELECT holiday FROM holiday_calendar) OR dayofweek(day) IN (0, 6) AS skip_with_weekend,
       day IN (SELECT holiday FROM holiday_calendar) AS skip_without_weekend
FROM d
