SELECT count(*) AS price_rows, count(DISTINCT chain) AS chain_count,
       count(DISTINCT token_address) AS token_count
FROM raw_token_prices
