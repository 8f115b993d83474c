WITH inv AS (SELECT gate, list_sort(list_distinct(list(v))) AS invalid_statuses FROM task_rules, unnest(allowed) AS u(v) WHERE v NOT IN (-1, 1, 2, 3) GROUP BY gate),
unk AS (SELECT gate, list_sort(list_distinct(list(task_id))) AS unknown_tasks FROM task_rules WHERE task_id NOT IN (SELECT task_id FROM task_log WHERE task_id IS NOT NULL) GROUP BY gate),
base AS (SELECT gate, count(DISTINCT rule) AS rules, count(*) - (SELECT count(*) FROM (SELECT DISTINCT gate AS g2, rule, task_id, allowed FROM task_rules) x WHERE x.g2 = t.gate) AS repeated_rows,
                count(DISTINCT rule) FILTER (WHERE len(allowed) = 0) AS empty_rules
         FROM task_rules t GROUP BY gate)
SELECT b.gate, b.rules, b.repeated_rows, coalesce(i.invalid_statuses, []) AS invalid_statuses, b.empty_rules,
       coalesce(u.unknown_tasks, []) AS unknown_tasks, i.invalid_statuses IS NULL AS valid
FROM base b LEFT JOIN inv i USING (gate) LEFT JOIN unk u USING (gate)
