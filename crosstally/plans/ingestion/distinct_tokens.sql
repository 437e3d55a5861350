SELECT DISTINCT chain, lower(payload ->> 'sendingAssetId') AS raw_address
FROM {{ transfer_payloads }}
WHERE raw_address IS NOT NULL
