SELECT 'raw_transfers' AS table_name, count(*) AS total_rows, min(evt_block_date) AS earliest,
       max(evt_block_date) AS latest, count(DISTINCT evt_block_date) AS days_covered
FROM raw_transfers
UNION ALL
SELECT 'raw_token_prices', count(*), min(price_date), max(price_date), count(DISTINCT price_date)
FROM raw_token_prices
UNION ALL
SELECT 'raw_eur_rates', count(*), min(rate_date), max(rate_date), count(DISTINCT rate_date)
FROM raw_eur_rates
UNION ALL
SELECT 'raw_fear_greed', count(*), min(index_date), max(index_date), count(DISTINCT index_date)
FROM raw_fear_greed
