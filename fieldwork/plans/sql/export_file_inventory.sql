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
per_path AS (SELECT path, count(*) AS n FROM export_rows GROUP BY path)
SELECT folder, feed, name_date, count(*) AS files, CAST(coalesce(sum(n), 0) AS BIGINT) AS rows,
       CAST(sum(length) AS BIGINT) AS total_length, max(modification_time) AS newest_modification
FROM cat LEFT JOIN per_path USING (path) WHERE feed IS NOT NULL GROUP BY folder, feed, name_date
