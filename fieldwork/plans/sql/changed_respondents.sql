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
repaired AS (
  SELECT x.path, x.feed, x.row_no, s.row_no AS sheet_row_no, x.record, x.uuid, x.date, x.id_temp, x.ID,
         x.status, x.EndPartCode, s.SampleSource, s.PPRespID, s.IsTest, x.markers
  FROM nrows x JOIN sample_sheet s ON s.feed = x.feed AND s.ID IS NOT DISTINCT FROM x.ID
),
invited AS (SELECT DISTINCT respondent_id FROM invite_list WHERE wave = 'Wave 8'),
kept AS (
  SELECT * FROM repaired
  WHERE (feed = 'online' AND id_temp IN (SELECT respondent_id FROM invited))
     OR (feed = 'offline' AND id_temp IS NOT NULL)
),
batch0 AS (
  SELECT CAST(row_number() OVER (ORDER BY CASE WHEN feed = 'offline' THEN 0 ELSE 1 END, path, row_no, sheet_row_no) - 1 AS BIGINT) AS seq,
         id_temp AS respondent_id,
         CASE WHEN PPRespID IS NULL OR trim(PPRespID) IN ('', 'NA', 'N/A', 'NULL', 'None', 'nan') THEN NULL
              ELSE nullif(CAST(trunc(CAST(trim(PPRespID) AS DECIMAL(38,10))) AS BIGINT), 0) END AS panel_id,
         SampleSource AS sample_source, status, EndPartCode AS part_code,
         CASE WHEN regexp_full_match(regexp_replace(date, ' {2,}', ' ', 'g'), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}')
          THEN try_strptime(regexp_replace(date, ' {2,}', ' ', 'g'), '%m/%d/%Y %H:%M') END AS completed_at
  FROM kept
),
batch AS (
  SELECT seq, respondent_id, panel_id, sample_source, status, part_code, completed_at,
         CAST(completed_at AS DATE) AS completed_on
  FROM batch0
),
stored AS (SELECT * FROM wave_ledger WHERE wave = 'Wave 8')
SELECT b.*, s.status AS stored_status, s.part_code AS stored_part_code
FROM batch b JOIN stored s ON s.respondent_id = b.respondent_id
WHERE NOT coalesce(b.status IS NOT NULL AND b.status = s.status AND b.part_code = 1 AND s.part_code = 1, FALSE)
