SELECT source_chain, block_date,
       (row_number() OVER (chain_day ORDER BY volume_usd DESC, tx_hash, log_index))::INT
           AS size_rank,
       tx_hash, log_index, sender, bridge_name, token_address, volume_usd,
       volume_usd / sum(volume_usd) OVER chain_day AS share_of_day
FROM {{ valued_transfers }}
WHERE volume_usd > 0
WINDOW chain_day AS (PARTITION BY source_chain, block_date)
QUALIFY size_rank <= 5
