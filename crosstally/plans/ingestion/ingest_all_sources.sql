WITH raw_transfers AS {{ load_transfers }}
SELECT 'raw_transfers' AS table_name, count(*) AS row_count,
       min(evt_block_date) AS earliest, max(evt_block_date) AS latest
FROM raw_transfers
UNION ALL
SELECT 'raw_token_prices', count(*), min(price_date), max(price_date)
FROM {{ ingest_token_prices }}
UNION ALL
SELECT 'raw_eur_rates', count(*), min(rate_date), max(rate_date)
FROM {{ ingest_eur_rates }}
UNION ALL
SELECT 'raw_fear_greed', count(*), min(index_date), max(index_date)
FROM {{ ingest_fear_greed }}
