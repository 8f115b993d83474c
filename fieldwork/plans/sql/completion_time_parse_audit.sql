WITH p AS (SELECT path, date, CASE WHEN regexp_full_match(regexp_replace(date, ' {2,}', ' ', 'g'), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}')
          THEN try_strptime(regexp_replace(date, ' {2,}', ' ', 'g'), '%m/%d/%Y %H:%M') END AS ts FROM export_rows)
SELECT path, count(*) AS rows,
       count(*) FILTER (WHERE date IS NULL OR date = '') AS empty,
       count(*) FILTER (WHERE ts IS NOT NULL) AS parsed,
       count(*) FILTER (WHERE NOT (date IS NULL OR date = '') AND ts IS NULL) AS unparsable,
       min(ts) AS earliest, max(ts) AS latest
FROM p GROUP BY path
