SELECT file_name, outcome, count(*) AS line_count
FROM {{ export_records }}
GROUP BY ALL
