SELECT member AS bridge_name, block_date, total_volume_usd, total_volume_eur, transfer_count,
       chains_used AS source_chain_count, avg_volume_usd, median_volume_usd, fear_greed_score,
       fear_greed_label
FROM {{ daily_volume_measures }}
WHERE dimension = 'bridge'
