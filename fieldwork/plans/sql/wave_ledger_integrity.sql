WITH k AS (SELECT *, count(*) OVER (PARTITION BY wave, respondent_id) AS n FROM wave_ledger),
p AS (
  SELECT wave, respondent_id, updated_at, list_sort(list_filter([
    CASE WHEN n > 1 THEN 'repeated_key' END,
    CASE WHEN part_code IS NOT NULL AND part_code <> 1 THEN 'bad_part_code' END,
    CASE WHEN (completed_on IS NULL) <> (completed_at IS NULL) OR completed_on <> CAST(completed_at AS DATE) THEN 'date_mismatch' END,
    CASE WHEN status IS NULL OR status NOT BETWEEN 1 AND 4 THEN 'bad_status' END], lambda x: x IS NOT NULL)) AS problems
  FROM k
)
SELECT * FROM p WHERE len(problems) > 0
