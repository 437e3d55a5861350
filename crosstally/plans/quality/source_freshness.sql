WITH newest_rows AS (
    SELECT 'raw_transfers' AS table_name, chain, max(evt_block_time) AS newest
    FROM raw_transfers GROUP BY chain
    UNION ALL
    SELECT 'raw_token_prices', chain, max(price_date) FROM raw_token_prices GROUP BY chain
    UNION ALL
    SELECT 'raw_eur_rates', NULL, max(rate_date) FROM raw_eur_rates
    UNION ALL
    SELECT 'raw_fear_greed', NULL, max(index_date) FROM raw_fear_greed
)
SELECT *, epoch(TIMESTAMP '2026-02-01 06:00:00' - newest) / 3600 AS age_hours,
       age_hours IS NULL OR age_hours > if(table_name = 'raw_transfers', 24, 96) AS is_stale
FROM newest_rows
