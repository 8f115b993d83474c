WITH catalogue AS (
    SELECT path, modification_time, regexp_extract(path, '^(.*)/', 1) AS folder,
           regexp_extract(path, '/(offline|online)_status_(\d{8})[^/]*\.xlsx$', 1) AS feed,
           regexp_extract(path, '/(offline|online)_status_(\d{8})[^/]*\.xlsx$', 2) AS day
    FROM export_files
), daily AS (
    SELECT folder, feed, strptime(day, '%Y%m%d')::DATE AS name_date, path,
           row_number() OVER (PARTITION BY folder, feed ORDER BY day) AS day_no,
           lead(strptime(day, '%Y%m%d')::DATE) OVER (PARTITION BY folder, feed ORDER BY day) AS next_date
    FROM (SELECT folder, feed, day, arg_max(path, (modification_time, path)) AS path
          FROM catalogue WHERE feed <> '' GROUP BY ALL)
), states AS (
    SELECT d.folder, d.feed, r.record, d.name_date, d.next_date, d.day_no, r.status, r.EndPartCode AS part_code
    FROM export_rows r JOIN daily d USING (path)
    QUALIFY row_number() OVER (PARTITION BY path, record ORDER BY row_no DESC) = 1
), runs AS (
    -- Unchanged states on successive days differ from their own numbering by a constant.
    SELECT *, day_no - row_number() OVER (PARTITION BY folder, feed, record, status, part_code ORDER BY day_no) AS run
    FROM states
)
SELECT folder, feed, record, min(name_date) AS valid_from, arg_max_null(next_date, day_no) AS valid_to, status, part_code,
       count(*) AS files
FROM runs GROUP BY folder, feed, record, status, part_code, run
