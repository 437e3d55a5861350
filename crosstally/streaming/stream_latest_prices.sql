SELECT DISTINCT ON (chain, token_address) *
FROM {{ price_ticks }}
ORDER BY price_time DESC
