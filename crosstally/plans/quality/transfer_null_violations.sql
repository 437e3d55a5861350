FROM (
    SELECT unnest([
               if(tx_hash IS NULL, 'tx_hash', NULL),
               if(log_index IS NULL, 'log_index', NULL),
               if(block_time IS NULL, 'block_time', NULL),
               if(block_date IS NULL, 'block_date', NULL),
               if(source_chain IS NULL, 'source_chain', NULL),
               if(sending_asset_id IS NULL, 'sending_asset_id', NULL),
               if(bridge_name IS NULL, 'bridge_name', NULL)
           ]) AS column_name, tx_hash, log_index, source_chain, block_date
    FROM {{ stage_transfers }}
)
WHERE column_name IS NOT NULL
