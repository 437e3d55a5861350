WITH keyed AS (
    SELECT 'stg_transfers' AS model_name, [tx_hash, log_index::VARCHAR] AS parts
    FROM {{ stage_transfers }}
    UNION ALL
    SELECT 'fct_transfers_enriched', [tx_hash, log_index::VARCHAR]
    FROM {{ build_transfer_fact }}
    UNION ALL
    SELECT 'stg_token_prices', [chain, token_address, price_date::VARCHAR]
    FROM {{ stage_token_prices }}
    UNION ALL
    SELECT 'stg_eur_rates', [rate_date::VARCHAR] FROM {{ stage_eur_rates }}
    UNION ALL
    SELECT 'stg_fear_greed', [fear_greed_date::VARCHAR] FROM {{ stage_fear_greed }}
)
SELECT model_name, parts[1] AS key_1, parts[2] AS key_2, parts[3] AS key_3, count(*) AS row_count
FROM keyed
WHERE list_count(parts) = len(parts)
GROUP BY ALL
HAVING row_count > 1
