SELECT source_chain, destination_chain_id,
       (SELECT chain_id FROM chain_ids WHERE chain_name = source_chain) AS source_chain_id,
       (SELECT min(chain_name) FROM chain_ids WHERE chain_id = destination_chain_id)
           AS destination_chain,
       count(*) AS transfer_count, count(volume_usd) AS priced_transfer_count,
       sum(COLUMNS('^volume_(usd|eur)$')) AS 'total_volume_\1'
FROM {{ valued_transfers }}
GROUP BY 1, 2
