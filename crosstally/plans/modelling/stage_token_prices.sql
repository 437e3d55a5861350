SELECT * REPLACE (ifnull(decimals, 18) AS decimals)
FROM (
    SELECT chain, lower(COLUMNS('^(token|raw)_address$')) AS '\1_address', price_date, price_usd
    FROM raw_token_prices
    WHERE price_usd > 0
)
LEFT JOIN (SELECT lower(token_address) AS token_address, decimals FROM token_decimals)
USING (token_address)
