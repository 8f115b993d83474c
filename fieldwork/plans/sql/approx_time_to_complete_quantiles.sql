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
),
drows AS (
  SELECT d.folder, d.feed, d.name_date, r.record, r.row_no, r.status, r.EndPartCode, r.id_temp
  FROM daily d JOIN export_rows r ON r.path = d.path
),
perfile AS (
  SELECT * FROM drows QUALIFY row_number() OVER (PARTITION BY folder, feed, name_date, record ORDER BY row_no DESC) = 1
),
tl AS (
  SELECT folder, feed, record, min(name_date) AS first_seen, max(name_date) AS last_seen,
         min(name_date) FILTER (WHERE EndPartCode = 1) AS part_one_on,
         min(name_date) FILTER (WHERE status IN (1, 2, 3)) AS final_on,
         min(name_date) FILTER (WHERE status = 3) AS completed_on,
         arg_max_null(status, name_date) AS last_status, arg_max_null(EndPartCode, name_date) AS last_part_code
  FROM perfile GROUP BY folder, feed, record
),
ids AS (
  SELECT folder, feed, record, arg_max(id_temp, (name_date, row_no)) FILTER (WHERE id_temp IS NOT NULL) AS id_temp
  FROM drows GROUP BY folder, feed, record
),
dd AS (SELECT feed, datediff('day', first_seen, completed_on) AS days FROM tl WHERE completed_on IS NOT NULL)
SELECT feed, count(*) AS completes, CAST(quantile_disc(days, 0.5) AS INTEGER) AS p50, CAST(quantile_disc(days, 0.9) AS INTEGER) AS p90, CAST(quantile_disc(days, 0.99) AS INTEGER) AS p99 FROM dd GROUP BY feed
