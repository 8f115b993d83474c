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
m AS (SELECT * FROM cat WHERE feed IS NOT NULL)
SELECT a.path, a.folder, a.feed, a.name_date, a.modification_time, count(*) AS overtaken
FROM m a JOIN m b ON a.folder = b.folder AND a.feed = b.feed AND b.name_date > a.name_date AND b.modification_time < a.modification_time
GROUP BY a.path, a.folder, a.feed, a.name_date, a.modification_time
