WITH updated AS ({update_status_ledger})
SELECT CASE WHEN s.respondent_id IS NULL THEN 'insert' ELSE 'update' END AS change, u.*
FROM updated u
LEFT JOIN (SELECT DISTINCT respondent_id FROM wave_ledger WHERE wave = 'Wave 8') s ON s.respondent_id = u.respondent_id
WHERE u.wave = 'Wave 8' AND u.updated_at = TIMESTAMP '2024-03-02 06:00:00'
