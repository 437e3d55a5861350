SELECT source_chain, token_address, count(*) AS transfer_count,
       median(volume_usd) AS median_volume_usd,
       median_volume_usd < 1e-3 OR median_volume_usd > 1e8 AS is_suspect
FROM {{ valued_transfers }} t
ANTI JOIN token_decimals d ON lower(d.token_address) = t.token_address AND d.decimals IS NOT NULL
WHERE volume_usd > 0
GROUP BY 1, 2
