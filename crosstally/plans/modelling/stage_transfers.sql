WITH decoded AS (
    SELECT *, json_transform(payload, '{
        "transactionId": "VARCHAR", "bridge": "VARCHAR", "integrator": "VARCHAR",
        "referrer": "VARCHAR", "sendingAssetId": "VARCHAR", "receiver": "VARCHAR",
        "minAmount": "DOUBLE", "destinationChainId": "INTEGER",
        "hasSourceSwaps": "BOOLEAN", "hasDestinationCall": "BOOLEAN"}') AS p,
        lower(p['sendingAssetId']) IS NOT DISTINCT FROM '0x' || repeat('0', 40) AS is_native_token
    FROM {{ transfer_payloads }}
)
SELECT evt_tx_hash AS tx_hash, evt_index AS log_index, p.transactionId AS transaction_id,
       evt_block_time AS block_time, evt_block_date AS block_date,
       evt_block_number AS block_number, chain AS source_chain,
       lower(contract_address) AS contract_address, p.destinationChainId AS destination_chain_id,
       coalesce(n.wrapped_native_token_address, lower(p.sendingAssetId)) AS sending_asset_id,
       lower(p.sendingAssetId) AS sending_asset_id_raw, is_native_token, p.minAmount AS amount_raw,
       p.bridge AS bridge_name, p.integrator AS integrator, p.referrer AS referrer,
       lower(p.receiver) AS receiver, p.hasSourceSwaps AS has_source_swaps,
       p.hasDestinationCall AS has_destination_call, evt_tx_from AS tx_from, evt_tx_to AS tx_to,
       evt_tx_index AS tx_index
FROM decoded
LEFT JOIN chain_native_tokens n ON n.chain_name = if(is_native_token, chain, NULL)
