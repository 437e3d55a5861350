SELECT member AS integrator, block_date, total_volume_usd, total_volume_eur, transfer_count,
       chains_used, bridges_used, avg_volume_usd, fear_greed_score, fear_greed_label
FROM {{ daily_volume_measures }}
WHERE dimension = 'integrator'
