SELECT wave, sample_source AS label, count(*) AS rows, count(*) FILTER (WHERE status = 3) AS completed,
         count(*) FILTER (WHERE status = 1) AS disqualified,
         count(*) FILTER (WHERE status = 2) AS over_quota,
         count(*) FILTER (WHERE status = 4 AND part_code IS NULL) AS in_progress,
         count(*) FILTER (WHERE status = 4 AND part_code = 1) AS part_one_only FROM wave_ledger GROUP BY wave, sample_source
UNION ALL
SELECT wave, 'Total', count(*), count(*) FILTER (WHERE status = 3) AS completed,
         count(*) FILTER (WHERE status = 1) AS disqualified,
         count(*) FILTER (WHERE status = 2) AS over_quota,
         count(*) FILTER (WHERE status = 4 AND part_code IS NULL) AS in_progress,
         count(*) FILTER (WHERE status = 4 AND part_code = 1) AS part_one_only FROM wave_ledger GROUP BY wave
