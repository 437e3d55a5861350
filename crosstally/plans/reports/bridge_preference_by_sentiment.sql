SELECT fear_greed_label, bridge_name, count(*) AS transfer_count,
       sum(volume_usd) AS total_volume_usd,
       count(*) / sum(count(*)) OVER mood AS transfer_share,
       transfer_share * sum(count(*)) OVER () / sum(count(*)) OVER (PARTITION BY bridge_name)
           AS lift,
       (rank() OVER (mood ORDER BY count(*) DESC))::INT AS preference_rank
FROM {{ valued_transfers }}
WHERE fear_greed_label IS NOT NULL AND bridge_name IS NOT NULL
GROUP BY 1, 2
WINDOW mood AS (PARTITION BY fear_greed_label)
