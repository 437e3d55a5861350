SELECT member AS source_chain,
       * EXCLUDE (dimension, member, chains_used, bridges_used, median_volume_usd)
FROM {{ daily_volume_measures }}
WHERE dimension = 'chain'
