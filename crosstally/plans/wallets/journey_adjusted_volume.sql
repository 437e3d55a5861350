WITH events AS (
    FROM {{ valued_transfers }} LEFT JOIN chain_ids ON chain_name = source_chain
), hops AS (
    SELECT DISTINCT ON (b.tx_hash, b.log_index)
           b.source_chain, b.block_date, b.volume_usd,
           a.tx_hash AS parent_hash, a.log_index AS parent_index, a.volume_usd AS delivered
    FROM events b
    LEFT JOIN events a
        ON a.receiver = b.sender AND a.destination_chain_id = b.chain_id
       AND a.block_time < b.block_time AND b.block_time <= a.block_time + INTERVAL 24 HOUR
    ORDER BY a.block_time DESC, a.tx_hash, a.log_index
), shares AS (
    SELECT *, sum(volume_usd) OVER (PARTITION BY parent_hash, parent_index) AS sent_on,
           least(coalesce(delivered / nullif(sent_on, 0), 0), 1) AS onward
    FROM hops
)
SELECT source_chain, block_date, count(*) AS transfer_count,
       count(parent_hash) AS onward_transfer_count,
       sum(volume_usd) AS total_volume_usd,
       sum(volume_usd * (1 - onward)) AS new_volume_usd,
       sum(volume_usd * onward) AS onward_volume_usd
FROM shares
GROUP BY 1, 2
