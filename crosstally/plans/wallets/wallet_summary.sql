SELECT sender, count(*) AS transfer_count, count(DISTINCT tx_hash) AS transaction_count,
       min(block_time) AS first_seen, max(block_time) AS last_seen,
       count(DISTINCT block_date) AS active_days, count(DISTINCT source_chain) AS chains_used,
       sum(volume_usd) AS total_volume_usd,
       first(bridge_name ORDER BY uses DESC, bridge_name) AS top_bridge
FROM (
    SELECT *, count(bridge_name) OVER (PARTITION BY sender, bridge_name) AS uses
    FROM {{ valued_transfers }}
    WHERE sender IS NOT NULL
)
GROUP BY 1
