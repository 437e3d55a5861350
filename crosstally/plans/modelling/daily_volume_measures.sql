-- Every measure of the daily marts, for each of their three dimensions.
SELECT d.dimension, d.member, block_date,
       count(*) AS transfer_count,
       count(volume_usd) AS priced_transfer_count,
       transfer_count - priced_transfer_count AS unpriced_transfer_count,
       count(*) FILTER (is_native_token) AS native_token_transfers,
       transfer_count - native_token_transfers AS erc20_transfers,
       count(DISTINCT source_chain) AS chains_used,
       count(DISTINCT bridge_name) AS bridges_used,
       sum(COLUMNS('^volume_(usd|eur)$')) AS 'total_volume_\1',
       avg(volume_usd) AS avg_volume_usd,
       median(volume_usd) AS median_volume_usd,
       max(COLUMNS('^fear_greed_(score|label)$')) AS 'fear_greed_\1'
FROM (
    SELECT *, unnest([
        {dimension: 'chain', member: source_chain},
        {dimension: 'bridge', member: bridge_name},
        {dimension: 'integrator', member: integrator}
    ]) AS d
    FROM {{ build_transfer_fact }}
)
GROUP BY 1, 2, 3
