WITH transfers AS (
    SELECT *, sum(volume_usd) OVER (PARTITION BY block_date) AS day_volume
    FROM {{ valued_transfers }}
)
SELECT dimension, member, block_date, count(*) AS transfer_count,
       sum(volume_usd) AS total_volume_usd,
       total_volume_usd / nullif(max(day_volume), 0) AS volume_share
FROM (
    SELECT *, unnest(['chain', 'bridge', 'integrator']) AS dimension,
           unnest([source_chain, bridge_name, integrator]) AS member
    FROM transfers
)
GROUP BY 1, 2, 3
