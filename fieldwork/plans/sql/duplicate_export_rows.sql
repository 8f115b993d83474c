SELECT path, min(row_no) AS first_row_no, record, count(*) AS copies
FROM export_rows GROUP BY path, record, uuid, date, id_temp, ID, status, EndPartCode, markers HAVING count(*) >= 2
