WITH j AS (
  SELECT s.*, m.SegmentName,
         CASE WHEN m.SegmentName = 'DAM' THEN 'Online DAM'
              WHEN m.SegmentName = 'ES' AND s.SurveyType = 'Online' THEN 'online - inhouse'
              WHEN m.SegmentName = 'External' THEN 'Offline - street intercept'
              WHEN m.SegmentName = 'ES' AND s.SurveyType = 'Offline' THEN 'Offline - F2F' END AS channel
  FROM panel_surveys s JOIN panel_members m ON s.ID = m.ID
  WHERE s.LastUpdateDate > TIMESTAMP '2023-12-12 00:00:00'
)
SELECT SegmentName, SurveyType, count(*) AS rows FROM j WHERE channel IS NULL GROUP BY ALL
