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
  SELECT r.path, d.feed, d.name_date, r.row_no, r.date, coalesce(r.id_temp, r.ID) AS id_temp, r.ID, r.status, r.EndPartCode
  FROM export_rows r JOIN daily d ON r.path = d.path
),
rep AS (
  SELECT x.*, s.row_no AS sheet_row_no, s.SampleSource, s.PPRespID
  FROM drows x JOIN sample_sheet s ON s.feed = x.feed AND s.ID IS NOT DISTINCT FROM x.ID
),
invited AS (SELECT DISTINCT respondent_id FROM invite_list WHERE wave = 'Wave 8'),
kept AS (
  SELECT * FROM rep
  WHERE (feed = 'online' AND id_temp IN (SELECT respondent_id FROM invited)) OR (feed = 'offline' AND id_temp IS NOT NULL)
),
b AS (
  SELECT name_date,
         row_number() OVER (ORDER BY name_date, CASE WHEN feed = 'offline' THEN 0 ELSE 1 END, path, row_no, sheet_row_no) AS seq,
         id_temp AS respondent_id,
         CASE WHEN PPRespID IS NULL OR trim(PPRespID) IN ('', 'NA', 'N/A', 'NULL', 'None', 'nan') THEN NULL
              ELSE nullif(CAST(trunc(CAST(trim(PPRespID) AS DECIMAL(38,10))) AS BIGINT), 0) END AS panel_id,
         SampleSource AS sample_source, status, EndPartCode AS part_code,
         CASE WHEN regexp_full_match(regexp_replace(date, ' {2,}', ' ', 'g'), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}')
          THEN try_strptime(regexp_replace(date, ' {2,}', ' ', 'g'), '%m/%d/%Y %H:%M') END AS completed_at
  FROM kept
),
lagged AS (
  SELECT *, lag(status) OVER w AS prev_status, lag(part_code) OVER w AS prev_part_code, row_number() OVER w AS rn
  FROM b WINDOW w AS (PARTITION BY respondent_id ORDER BY seq)
),
flagged AS (
  SELECT *, rn > 1 AND coalesce(status IS NOT NULL AND status = prev_status AND part_code = 1 AND prev_part_code = 1, FALSE) AS skipped
  FROM lagged
),
firsts AS (SELECT respondent_id, panel_id, sample_source FROM flagged WHERE rn = 1),
days AS (SELECT DISTINCT name_date FROM daily),
state AS (
  SELECT d.name_date, u.respondent_id, arg_max_null(u.status, u.seq) AS status,
         CASE WHEN arg_max_null(u.part_code, u.seq) = 1 THEN 1 END AS part_code
  FROM days d JOIN flagged u ON u.name_date <= d.name_date AND NOT u.skipped
  GROUP BY d.name_date, u.respondent_id
),
labelled AS (SELECT s.*, f.sample_source FROM state s JOIN firsts f USING (respondent_id))
SELECT name_date, sample_source AS label, count(*) FILTER (WHERE status = 3) AS completed,
         count(*) FILTER (WHERE status = 1) AS disqualified,
         count(*) FILTER (WHERE status = 2) AS over_quota,
         count(*) FILTER (WHERE status = 4 AND part_code IS NULL) AS in_progress,
         count(*) FILTER (WHERE status = 4 AND part_code = 1) AS part_one_only FROM labelled GROUP BY name_date, sample_source
UNION ALL
SELECT d.name_date, 'Total',
       count(l.respondent_id) FILTER (WHERE l.status = 3), count(l.respondent_id) FILTER (WHERE l.status = 1),
       count(l.respondent_id) FILTER (WHERE l.status = 2), count(l.respondent_id) FILTER (WHERE l.status = 4 AND l.part_code IS NULL),
       count(l.respondent_id) FILTER (WHERE l.status = 4 AND l.part_code = 1)
FROM days d LEFT JOIN labelled l USING (name_date) GROUP BY d.name_date
