WITH seen AS (
  SELECT id_temp AS seen_id FROM export_rows WHERE feed = 'online' AND id_temp IS NOT NULL
  UNION SELECT ID FROM export_rows WHERE feed = 'online' AND ID IS NOT NULL
)
SELECT respondent_id, count(*) AS listed FROM invite_list WHERE wave = 'Wave 8' AND respondent_id NOT IN (SELECT seen_id FROM seen) GROUP BY respondent_id
