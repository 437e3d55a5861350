SELECT evt_tx_hash, evt_index, count(*) AS delivery_count,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
       CASE WHEN count(DISTINCT (chain, evt_block_date, evt_block_time, evt_block_number)) > 1
                THEN 'block changed'
            WHEN count(DISTINCT [bridgedata]) > 1 THEN 'payload changed'
            WHEN count(DISTINCT (contract_address, evt_tx_from, evt_tx_to, evt_tx_index)) > 1
                THEN 'transaction changed'
            WHEN count(DISTINCT loaded_at) > 1 THEN 'redelivered'
            ELSE 'exact repeat' END AS revision
FROM raw_transfers
WHERE evt_tx_hash IS NOT NULL AND evt_index IS NOT NULL
GROUP BY 1, 2
HAVING delivery_count > 1
