WITH candles AS (
    SELECT chain, token_address, price_time::DATE AS price_date,
           first(price_usd ORDER BY price_time) AS open_usd, max(price_usd) AS high_usd,
           min(price_usd) AS low_usd, last(price_usd ORDER BY price_time) AS close_usd,
           count(*) AS tick_count
    FROM {{ price_ticks }}
    GROUP BY ALL
)
SELECT c.*, p.close_usd AS previous_close_usd
FROM candles c
LEFT JOIN candles p
    ON p.chain = c.chain AND p.token_address = c.token_address AND p.price_date = c.price_date - 1
