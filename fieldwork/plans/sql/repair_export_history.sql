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
)
SELECT r.path, c.feed, r.row_no, s.row_no AS sheet_row_no, r.record, r.uuid, r.date, coalesce(r.id_temp, r.ID) AS id_temp, r.ID,
       r.status, r.EndPartCode, s.SampleSource, s.PPRespID, s.IsTest, r.markers
FROM export_rows r JOIN cat c ON c.path = r.path AND c.feed IS NOT NULL
JOIN sample_sheet s ON s.feed = c.feed AND s.ID IS NOT DISTINCT FROM r.ID
