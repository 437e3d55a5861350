WITH lagged AS (
    SELECT source_chain, block_date, sum(volume_usd) AS volume, unnest(range(8))::INT AS lag_days
    FROM {{ valued_transfers }}
    WHERE volume_usd IS NOT NULL
    GROUP BY 1, 2
),
scores AS (
    SELECT index_date, max(index_value) AS score
    FROM raw_fear_greed
    WHERE index_value BETWEEN 0 AND 100
    GROUP BY 1
)
SELECT source_chain, lag_days, count(score) AS day_count,
       if(day_count >= 3, nullif(corr(volume, score), 'NaN'::DOUBLE), NULL) AS correlation
FROM lagged
LEFT JOIN scores ON index_date = block_date - lag_days
GROUP BY 1, 2
