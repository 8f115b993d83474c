SELECT b.respondent_id, b.status AS status_before, b.sample_source AS source_before, n.status AS status_now, n.sample_source AS source_now,
       b.sample_source = n.sample_source AS same_source
FROM wave_ledger b JOIN wave_ledger n ON b.respondent_id = n.respondent_id AND b.wave = 'Wave 7' AND n.wave = 'Wave 8'
