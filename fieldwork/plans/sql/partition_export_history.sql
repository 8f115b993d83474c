WITH named AS (SELECT path, regexp_extract(path, '([^/]*)$', 1) AS name FROM export_rows)
SELECT regexp_extract(name, '(?s)^(offline|online)_status_.*\.xlsx$', 1) AS feed,
       coalesce(CAST(try_strptime(nullif(regexp_extract(name, '(?s)^(?:offline|online)_status_([0-9]{8}).*\.xlsx$', 1), ''), '%Y%m%d') AS DATE),
                DATE '1900-01-01') AS name_date,
       count(DISTINCT path) AS files, count(*) AS rows
FROM named WHERE regexp_matches(name, '(?s)^(offline|online)_status_.*\.xlsx$')
GROUP BY ALL
