-- The first release of a warehouse.
SELECT table_name, 1 AS release_number, row_count, NULL::DOUBLE AS total_volume_eur
FROM (VALUES
    ('raw_transfers', (SELECT count(*) FROM raw_transfers)),
    ('raw_token_prices', (SELECT count(*) FROM raw_token_prices)),
    ('raw_eur_rates', (SELECT count(*) FROM raw_eur_rates)),
    ('raw_fear_greed', (SELECT count(*) FROM raw_fear_greed))
) counted(table_name, row_count)
UNION ALL
SELECT model_name, 1, row_count, total_volume_eur
FROM {{ build_warehouse }}
WHERE materialization = 'table'
