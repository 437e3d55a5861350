SELECT chain, lower(token_address) AS token_address, price_time,
       first(price_usd ORDER BY fetched_at DESC, response_id DESC, price_usd DESC) AS price_usd
FROM {{ price_points }}
WHERE price_usd > 0 AND isfinite(price_usd)
GROUP BY 1, 2, 3
