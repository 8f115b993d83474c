SELECT path, count(*) AS rows,
       count(*) FILTER (WHERE id_temp IS NULL) AS id_temp_missing,
       count(*) FILTER (WHERE id_temp IS NULL AND ID IS NOT NULL) AS backfilled,
       count(*) FILTER (WHERE id_temp IS NULL AND ID IS NULL) AS still_missing,
       count(*) FILTER (WHERE id_temp IS NOT NULL AND ID IS NOT NULL AND id_temp <> ID) AS conflicting
FROM export_rows GROUP BY path
