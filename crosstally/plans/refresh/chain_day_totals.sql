SELECT source_chain, block_date, count(*) AS transfer_count,
       count(volume_usd) AS priced_transfer_count,
       sum(COLUMNS('^volume_(usd|eur)$')) AS 'total_volume_\1'
FROM {{ valued_transfers }}
GROUP BY 1, 2
