WITH stored AS (SELECT DISTINCT * FROM wave_ledger WHERE wave = 'Wave 8'),
export_files AS (
  SELECT * FROM main.export_files
  WHERE CAST(try_strptime(nullif(regexp_extract(path, '(?s)/(?:offline|online)_status_([0-9]{8})[^/]*\.xlsx$', 1), ''), '%Y%m%d') AS DATE)
        <= (SELECT CAST(max(updated_at) AS DATE) FROM stored)
),
expected AS (SELECT * FROM ({replay_snapshot_history}) WHERE wave = 'Wave 8'),
compared AS (
  SELECT coalesce(s.respondent_id, e.respondent_id) AS respondent_id,
         CASE WHEN s.wave IS NULL THEN 'missing' WHEN e.wave IS NULL THEN 'unexplained' ELSE 'different' END AS finding,
         CASE WHEN s.wave IS NULL OR e.wave IS NULL THEN CAST([] AS VARCHAR[]) ELSE list_filter([
           CASE WHEN s.completed_at IS DISTINCT FROM e.completed_at THEN 'completed_at' END,
           CASE WHEN s.completed_on IS DISTINCT FROM e.completed_on THEN 'completed_on' END,
           CASE WHEN s.panel_id IS DISTINCT FROM e.panel_id THEN 'panel_id' END,
           CASE WHEN s.part_code IS DISTINCT FROM e.part_code THEN 'part_code' END,
           CASE WHEN s.sample_source IS DISTINCT FROM e.sample_source THEN 'sample_source' END,
           CASE WHEN s.status IS DISTINCT FROM e.status THEN 'status' END], lambda x: x IS NOT NULL) END AS differing,
         s.status AS stored_status, e.status AS expected_status
  FROM stored s FULL JOIN expected e ON s.respondent_id = e.respondent_id
)
SELECT * FROM compared WHERE finding <> 'different' OR len(differing) > 0
