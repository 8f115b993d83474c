WITH items AS (SELECT DISTINCT path, row_no, unnest(string_split(markers, ',')) AS marker FROM export_rows WHERE markers IS NOT NULL),
c AS (SELECT marker, count(*) AS n FROM items WHERE marker <> '' GROUP BY marker)
SELECT marker, CAST(n AS DOUBLE) AS rows_estimate FROM c WHERE n >= 0.02 * (SELECT count(*) FROM export_rows)
