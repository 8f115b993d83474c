WITH seen AS (
  SELECT id_temp AS seen_id FROM export_rows WHERE feed = 'online' AND id_temp IS NOT NULL
  UNION SELECT ID FROM export_rows WHERE feed = 'online' AND ID IS NOT NULL
),
inv AS (SELECT DISTINCT wave, respondent_id FROM invite_list)
SELECT i.wave, count(*) AS invited,
       count(*) FILTER (WHERE i.respondent_id IN (SELECT seen_id FROM seen)) AS started,
       count(*) FILTER (WHERE l.respondent_id IS NOT NULL) AS in_ledger,
       count(*) FILTER (WHERE l.status = 3) AS completed,
       count(*) FILTER (WHERE l.status = 3) / count(*) AS completion_rate
FROM inv i LEFT JOIN wave_ledger l ON l.wave = i.wave AND l.respondent_id = i.respondent_id GROUP BY i.wave
