WITH incoming AS (
    SELECT chain, token_address, price_time::DATE AS price_date, avg(price_usd) AS price_usd
    FROM {{ price_ticks }}
    GROUP BY ALL
)
SELECT chain, token_address, price_date,
       coalesce(i.price_usd, s.price_usd) AS price_usd, s.price_usd AS previous_price_usd,
       CASE WHEN s.price_usd IS NULL THEN 'inserted'
            WHEN i.price_usd IS NULL THEN 'kept'
            ELSE 'updated' END AS change_type
FROM {{ daily_token_prices }} s
FULL JOIN incoming i USING (chain, token_address, price_date)
