WITH w8 AS (SELECT * FROM wave_ledger WHERE wave = 'Wave 8')
SELECT lower(rtrim(sample_source, ' ')) AS label_key, count(*) FILTER (WHERE status = 3) AS completed,
         count(*) FILTER (WHERE status = 1) AS disqualified,
         count(*) FILTER (WHERE status = 2) AS over_quota,
         count(*) FILTER (WHERE status = 4 AND part_code IS NULL) AS in_progress,
         count(*) FILTER (WHERE status = 4 AND part_code = 1) AS part_one_only, count(DISTINCT sample_source) AS variants FROM w8 GROUP BY label_key
UNION ALL
SELECT 'Total', count(*) FILTER (WHERE status = 3) AS completed,
         count(*) FILTER (WHERE status = 1) AS disqualified,
         count(*) FILTER (WHERE status = 2) AS over_quota,
         count(*) FILTER (WHERE status = 4 AND part_code IS NULL) AS in_progress,
         count(*) FILTER (WHERE status = 4 AND part_code = 1) AS part_one_only, NULL FROM w8
