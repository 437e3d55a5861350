WITH prices AS {{ daily_token_prices }}
SELECT a.chain, a.token_address, a.price_date + 1 AS first_missing_date,
       b.price_date - 1 AS last_missing_date, (b.price_date - a.price_date - 1)::INT AS missing_days
FROM prices a
ASOF JOIN prices b
    ON a.chain = b.chain AND a.token_address = b.token_address AND a.price_date < b.price_date
WHERE missing_days > 0
