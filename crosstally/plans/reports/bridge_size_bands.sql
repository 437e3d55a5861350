SELECT bridge_name,
       CASE WHEN volume_usd IS NULL THEN 'unpriced'
            WHEN volume_usd < 10 THEN 'dust'
            WHEN volume_usd < 1000 THEN 'retail'
            WHEN volume_usd < 100000 THEN 'large'
            ELSE 'institutional' END AS size_band,
       count(*) AS transfer_count, sum(volume_usd) AS total_volume_usd,
       transfer_count / sum(transfer_count) OVER bridge AS transfer_share,
       total_volume_usd / nullif(sum(total_volume_usd) OVER bridge, 0) AS volume_share
FROM {{ valued_transfers }}
GROUP BY 1, 2
WINDOW bridge AS (PARTITION BY bridge_name)
