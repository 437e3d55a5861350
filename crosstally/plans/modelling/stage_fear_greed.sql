SELECT index_date AS fear_greed_date, try_cast(index_value AS INT) AS fear_greed_score,
       value_classification AS fear_greed_label
FROM raw_fear_greed
WHERE index_value IS NOT NULL
