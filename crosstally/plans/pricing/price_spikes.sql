WITH neighbours AS (
    SELECT chain, token_address, price_date, price_usd,
           lag(price_usd) OVER series AS previous_price_usd,
           lead(price_usd) OVER series AS next_price_usd
    FROM {{ daily_token_prices }}
    WINDOW series AS (PARTITION BY chain, token_address ORDER BY price_date)
)
SELECT *, CASE
    WHEN price_usd > previous_price_usd AND price_usd > next_price_usd
        THEN least(price_usd / previous_price_usd, price_usd / next_price_usd)
    WHEN price_usd < previous_price_usd AND price_usd < next_price_usd
        THEN least(previous_price_usd / price_usd, next_price_usd / price_usd)
    END AS spike_factor
FROM neighbours
WHERE spike_factor >= 3
