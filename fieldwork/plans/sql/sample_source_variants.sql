WITH l AS (
  SELECT sample_source AS label, 'ledger' AS src FROM wave_ledger WHERE sample_source IS NOT NULL
  UNION ALL SELECT SampleSource, 'sheet' FROM sample_sheet WHERE SampleSource IS NOT NULL
)
SELECT lower(trim(label, ' ')) AS key, list_sort(list_distinct(list(label))) AS variants,
       count(*) FILTER (WHERE src = 'ledger') AS ledger_rows, count(*) FILTER (WHERE src = 'sheet') AS sheet_rows
FROM l GROUP BY key HAVING count(DISTINCT label) >= 2
