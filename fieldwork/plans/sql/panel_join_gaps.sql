WITH
s AS (SELECT * FROM panel_surveys), m AS (SELECT * FROM panel_members),
a AS (SELECT 'survey_without_member' AS kind, count(*) AS rows, count(DISTINCT ID) AS ids FROM s WHERE ID IS NULL OR ID NOT IN (SELECT ID FROM m WHERE ID IS NOT NULL)),
b AS (SELECT 'member_without_survey', count(*), count(DISTINCT ID) FROM m WHERE ID IS NULL OR ID NOT IN (SELECT ID FROM s WHERE ID IS NOT NULL)),
c AS (SELECT 'repeated_member', CAST(coalesce(sum(n), 0) AS BIGINT), count(*) FROM (SELECT ID, count(*) AS n FROM m WHERE ID IS NOT NULL GROUP BY ID HAVING count(*) > 1)),
d AS (SELECT 'repeated_survey', CAST(coalesce(sum(n), 0) AS BIGINT), count(*) FROM (SELECT ID, count(*) AS n FROM s WHERE ID IS NOT NULL GROUP BY ID HAVING count(*) > 1))
SELECT * FROM a UNION ALL SELECT * FROM b UNION ALL SELECT * FROM c UNION ALL SELECT * FROM d
