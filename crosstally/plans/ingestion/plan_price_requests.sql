SELECT t.chain, t.raw_address,
       if(t.raw_address = '0x' || repeat('0', 40), n.wrapped_native_token_address, t.raw_address)
           AS token_address,
       p.platform_id,
       CASE WHEN p.platform_id IS NULL THEN 'no platform mapping'
            WHEN token_address IS NULL THEN 'no native token mapping' END AS skip_reason
FROM {{ distinct_tokens }} t
LEFT JOIN chain_platforms p ON p.chain = t.chain
LEFT JOIN chain_native_tokens n ON n.chain_name = t.chain
