SELECT *, coalesce(
    (SELECT max(decimals) FROM token_decimals d WHERE lower(d.token_address) = p.token_address), 18
) AS decimals
FROM (
    SELECT chain, lower(token_address) AS token_address, price_date,
           avg(price_usd) AS price_usd, count(*) AS point_count
    FROM raw_token_prices
    WHERE chain IS NOT NULL AND token_address IS NOT NULL AND price_date IS NOT NULL
      AND price_usd > 0 AND isfinite(price_usd)
    GROUP BY 1, 2, 3
) p
