WITH ledger AS (SELECT * FROM ({update_status_ledger}) WHERE wave = 'Wave 8'),
sheet AS (SELECT ID, arg_min(struct_pack(s := SampleSource), row_no).s AS sample_source FROM sample_sheet WHERE ID IS NOT NULL GROUP BY ID),
invited AS (SELECT DISTINCT respondent_id FROM invite_list WHERE wave = 'Wave 8'),
exported AS (SELECT id_temp AS id FROM export_rows UNION SELECT ID FROM export_rows),
everyone AS (SELECT ID AS respondent_id FROM sheet UNION SELECT respondent_id FROM invited UNION SELECT respondent_id FROM ledger)
SELECT e.respondent_id, s.ID IS NOT NULL AS sampled, i.respondent_id IS NOT NULL AS invited,
       CASE WHEN l.wave IS NULL THEN s.sample_source ELSE l.sample_source END AS sample_source,
       CASE WHEN l.wave IS NULL AND x.id IS NOT NULL THEN 'not_recorded' WHEN l.wave IS NULL THEN 'not_started'
            WHEN l.status = 3 THEN 'completed' WHEN l.status = 1 THEN 'disqualified' WHEN l.status = 2 THEN 'over_quota'
            WHEN l.status = 4 AND l.part_code = 1 THEN 'part_one_only' WHEN l.status = 4 AND l.part_code IS NULL THEN 'in_progress'
            ELSE 'unknown' END AS disposition
FROM everyone e
LEFT JOIN sheet s ON s.ID = e.respondent_id
LEFT JOIN invited i ON i.respondent_id = e.respondent_id
LEFT JOIN ledger l ON l.respondent_id = e.respondent_id
LEFT JOIN exported x ON x.id = e.respondent_id
