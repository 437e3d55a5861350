SELECT value_classification, count(*) AS observation_count
FROM raw_fear_greed
WHERE value_classification IS NOT NULL
GROUP BY ALL
