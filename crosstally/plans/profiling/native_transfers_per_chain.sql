SELECT chain, transfer_count AS native_token_transfers
FROM {{ token_frequency }}
WHERE token_address = '0x' || repeat('0', 40)
