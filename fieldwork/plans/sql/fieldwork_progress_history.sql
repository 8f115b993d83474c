WITH cat0 AS (
  SELECT path, modification_time, length,
         regexp_extract(path, '^(.*)/', 1) AS folder,
         regexp_extract(path, '([^/]*)$', 1) AS name
  FROM export_files
),
cat AS (
  SELECT path, modification_time, length, folder,
         nullif(regexp_extract(name, '(?s)^(offline|online)_status_.*\.xlsx$', 1), '') AS feed,
         CAST(try_strptime(nullif(regexp_extract(name, '(?s)^(?:offline|online)_status_([0-9]{8}).*\.xlsx$', 1), ''), '%Y%m%d') AS DATE) AS name_date
  FROM cat0
),
daily AS (
  SELECT folder, feed, name_date, path, modification_time FROM cat WHERE feed IS NOT NULL AND name_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY folder, feed, name_date ORDER BY modification_time DESC, path DESC) = 1
)
SELECT d.folder, d.feed, d.name_date, d.path, count(r.path) AS rows,
       count(r.path) FILTER (WHERE r.status = 3) AS completed,
       count(r.path) FILTER (WHERE r.status = 1) AS disqualified,
       count(r.path) FILTER (WHERE r.status = 2) AS over_quota,
       count(r.path) FILTER (WHERE r.status = 4 AND r.EndPartCode = 1) AS part_one_only,
       count(r.path) FILTER (WHERE r.status = 4 AND (r.EndPartCode IS NULL OR r.EndPartCode <> 1)) AS in_progress,
       count(r.path) FILTER (WHERE r.status IS NULL OR r.status NOT IN (1, 2, 3, 4)) AS other
FROM daily d LEFT JOIN export_rows r ON r.path = d.path GROUP BY d.folder, d.feed, d.name_date, d.path
