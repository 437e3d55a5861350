SELECT 'fct_transfers_enriched' AS model_name, 'table' AS materialization, count(*) AS row_count,
       count(*) AS transfer_count, sum(COLUMNS('^volume_(usd|eur)$')) AS 'total_volume_\1'
FROM {{ build_transfer_fact }}
UNION ALL
SELECT 'agg_daily_volume_by_' || dimension, 'table', count(transfer_count),
       coalesce(sum(transfer_count), 0)::BIGINT, sum(total_volume_usd), sum(total_volume_eur)
FROM (VALUES ('chain'), ('bridge'), ('integrator')) marts(dimension)
LEFT JOIN {{ daily_volume_measures }} USING (dimension)
GROUP BY dimension
UNION ALL
SELECT model_name, 'view', row_count, NULL, NULL, NULL
FROM (VALUES
    ('stg_transfers', (SELECT count(*) FROM {{ stage_transfers }})),
    ('stg_token_prices', (SELECT count(*) FROM {{ stage_token_prices }})),
    ('stg_eur_rates', (SELECT count(*) FROM {{ stage_eur_rates }})),
    ('stg_fear_greed', (SELECT count(*) FROM {{ stage_fear_greed }}))
) views(model_name, row_count)
