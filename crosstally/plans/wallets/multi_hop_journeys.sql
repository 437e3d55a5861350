WITH transfers AS {{ staged_events }},
links AS (
    SELECT DISTINCT ON (b.tx_hash, b.log_index)
           b.tx_hash, b.log_index, a.tx_hash AS parent_hash, a.log_index AS parent_index
    FROM transfers b
    JOIN chain_ids c ON c.chain_name = b.source_chain
    JOIN transfers a
        ON a.receiver = lower(b.tx_from) AND a.destination_chain_id = c.chain_id
       AND a.block_time < b.block_time AND b.block_time <= a.block_time + INTERVAL 24 HOUR
    ORDER BY a.block_time DESC, a.tx_hash, a.log_index
)
FROM (
    WITH RECURSIVE journeys AS (
        SELECT tx_hash, log_index, tx_hash AS origin_tx_hash, log_index AS origin_log_index,
               source_chain AS origin_chain, 0 AS hop_number
        FROM transfers ANTI JOIN links USING (tx_hash, log_index)
        UNION ALL
        SELECT l.tx_hash, l.log_index, origin_tx_hash, origin_log_index, origin_chain,
               hop_number + 1
        FROM journeys j JOIN links l ON parent_hash = j.tx_hash AND parent_index = j.log_index
    )
    FROM journeys
)
