SELECT date_trunc('month', block_date)::DATE AS month_start, detail_level,
       if(contains(detail_level, 'chain'), source_chain, NULL) AS source_chain,
       if(contains(detail_level, 'bridge'), bridge_name, NULL) AS bridge_name,
       count(*) AS transfer_count, count(DISTINCT sender) AS sender_count,
       sum(COLUMNS('^volume_(usd|eur)$')) AS 'total_volume_\1'
FROM (
    SELECT *, unnest(['chain_bridge', 'chain', 'bridge', 'total']) AS detail_level
    FROM {{ valued_transfers }}
    WHERE block_date IS NOT NULL
)
GROUP BY 1, 2, 3, 4
