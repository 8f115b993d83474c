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
newest AS (
  SELECT folder, feed, path, modification_time FROM cat WHERE feed IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY folder, feed ORDER BY modification_time DESC, path DESC) = 1
)
SELECT folder, feed, path, modification_time FROM newest
