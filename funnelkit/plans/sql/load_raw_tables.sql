-- Data lines per uploaded file (the header line excluded), by table name.
SELECT upper(replace(file_name, '.csv', '')) AS table_name,
       count(*) FILTER (WHERE line_number > 1) AS row_count
FROM raw_file_lines
GROUP BY 1
ORDER BY 1
