SELECT * EXCLUDE (file_name, outcome)
FROM {{ export_records }}
WHERE outcome = 'loaded'
