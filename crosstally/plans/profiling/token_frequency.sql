SELECT chain, payload ->> 'sendingAssetId' AS token_address, count(*) AS transfer_count
FROM {{ transfer_payloads }}
GROUP BY ALL
