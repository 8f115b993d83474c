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
),
nrows AS (
  SELECT r.path, n.feed, r.row_no, r.record, r.uuid, r.date, coalesce(r.id_temp, r.ID) AS id_temp, r.ID,
         r.status, r.EndPartCode, r.markers
  FROM export_rows r JOIN newest n ON r.path = n.path
),
items AS (
  SELECT DISTINCT path, row_no, feed, status, unnest(string_split(markers, ',')) AS marker FROM nrows WHERE markers IS NOT NULL
)
SELECT feed, marker, count(*) AS rows, count(*) FILTER (WHERE status = 3) AS completed, count(*) FILTER (WHERE status = 2) AS over_quota, count(*) FILTER (WHERE status = 4) AS in_progress FROM items WHERE marker <> '' GROUP BY feed, marker
