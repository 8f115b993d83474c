SELECT feed, ID, count(*) AS rows, count(DISTINCT PPRespID) AS panel_ids, count(DISTINCT SampleSource) AS sources FROM sample_sheet GROUP BY feed, ID HAVING count(*) >= 2
