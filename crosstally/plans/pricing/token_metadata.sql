WITH listed AS (
    SELECT DISTINCT ON (1) lower(token_address) AS address, symbol, decimals
    FROM token_decimals
    ORDER BY decimals DESC NULLS LAST, symbol DESC NULLS LAST
)
SELECT source_chain, lower(sending_asset_id) AS token_address, symbol,
       coalesce(l.decimals, 18) AS decimals, l.decimals IS NULL AS decimals_assumed,
       bool_or(is_native_token) AS sent_as_native,
       min(block_date) AS first_date, max(block_date) AS last_date
FROM {{ stage_transfers }}
LEFT JOIN listed l ON l.address = lower(sending_asset_id)
WHERE source_chain IS NOT NULL AND sending_asset_id IS NOT NULL
GROUP BY ALL
