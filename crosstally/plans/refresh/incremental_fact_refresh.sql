SELECT block_date, source_chain, transfer_count, total_volume_usd, total_volume_eur,
       EXISTS (
           FROM raw_transfers
           WHERE loaded_at >= TIMESTAMP '2026-01-25'
             AND evt_block_date IS NOT DISTINCT FROM block_date
       ) AS was_rebuilt
FROM {{ daily_volume_by_chain }}
