SELECT tx_hash, log_index, block_time, block_date, source_chain, bridge_name, integrator,
       sending_asset_id, volume_usd, volume_eur, fear_greed_score
FROM {{ build_transfer_fact }}
