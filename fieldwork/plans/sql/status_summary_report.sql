WITH j AS (
  SELECT s.*, m.SegmentName,
         CASE WHEN m.SegmentName = 'DAM' THEN 'Online DAM'
              WHEN m.SegmentName = 'ES' AND s.SurveyType = 'Online' THEN 'online - inhouse'
              WHEN m.SegmentName = 'External' THEN 'Offline - street intercept'
              WHEN m.SegmentName = 'ES' AND s.SurveyType = 'Offline' THEN 'Offline - F2F' END AS channel
  FROM panel_surveys s JOIN panel_members m ON s.ID = m.ID
  WHERE s.LastUpdateDate > TIMESTAMP '2023-12-12 00:00:00'
),
w8 AS (SELECT * FROM wave_ledger WHERE wave = 'Wave 8'),
secs AS (
  SELECT 'panel_totals' AS section, channel AS label, CAST(NULL AS DATE) AS day, count(*) FILTER (WHERE SurveyStatus = 'COMPLETED') AS completed,
       count(*) FILTER (WHERE SurveyStatus = 'DISQUALIFIED') AS disqualified,
       count(*) FILTER (WHERE SurveyStatus = 'OVERQUOTA') AS over_quota,
       count(*) FILTER (WHERE SurveyStatus = 'ACTIVE') AS in_progress,
       CAST(NULL AS BIGINT) AS part_one_only FROM j GROUP BY channel
  UNION ALL SELECT 'panel_totals', 'Total', NULL, count(*) FILTER (WHERE SurveyStatus = 'COMPLETED') AS completed,
       count(*) FILTER (WHERE SurveyStatus = 'DISQUALIFIED') AS disqualified,
       count(*) FILTER (WHERE SurveyStatus = 'OVERQUOTA') AS over_quota,
       count(*) FILTER (WHERE SurveyStatus = 'ACTIVE') AS in_progress,
       CAST(NULL AS BIGINT) AS part_one_only FROM j
  UNION ALL SELECT 'vendor_totals', sample_source, NULL, count(*) FILTER (WHERE status = 3) AS completed,
         count(*) FILTER (WHERE status = 1) AS disqualified,
         count(*) FILTER (WHERE status = 2) AS over_quota,
         count(*) FILTER (WHERE status = 4 AND part_code IS NULL) AS in_progress,
         count(*) FILTER (WHERE status = 4 AND part_code = 1) AS part_one_only FROM w8 GROUP BY sample_source
  UNION ALL SELECT 'vendor_totals', 'Total', NULL, count(*) FILTER (WHERE status = 3) AS completed,
         count(*) FILTER (WHERE status = 1) AS disqualified,
         count(*) FILTER (WHERE status = 2) AS over_quota,
         count(*) FILTER (WHERE status = 4 AND part_code IS NULL) AS in_progress,
         count(*) FILTER (WHERE status = 4 AND part_code = 1) AS part_one_only FROM w8
  UNION ALL SELECT 'panel_daily', channel, CompletionDate, count(*) FILTER (WHERE SurveyStatus = 'COMPLETED') AS completed,
       count(*) FILTER (WHERE SurveyStatus = 'DISQUALIFIED') AS disqualified,
       count(*) FILTER (WHERE SurveyStatus = 'OVERQUOTA') AS over_quota,
       count(*) FILTER (WHERE SurveyStatus = 'ACTIVE') AS in_progress,
       CAST(NULL AS BIGINT) AS part_one_only FROM j GROUP BY channel, CompletionDate
  UNION ALL SELECT 'vendor_daily', sample_source, completed_on, count(*) FILTER (WHERE status = 3) AS completed,
         count(*) FILTER (WHERE status = 1) AS disqualified,
         count(*) FILTER (WHERE status = 2) AS over_quota,
         count(*) FILTER (WHERE status = 4 AND part_code IS NULL) AS in_progress,
         count(*) FILTER (WHERE status = 4 AND part_code = 1) AS part_one_only FROM w8 GROUP BY sample_source, completed_on
)
SELECT section, CAST(row_number() OVER (PARTITION BY section ORDER BY coalesce(label = 'Total', FALSE), lower(label) ASC NULLS FIRST, label ASC NULLS FIRST, day DESC NULLS LAST) AS INTEGER) AS position,
       label, day, completed, disqualified, over_quota, in_progress, part_one_only
FROM secs
