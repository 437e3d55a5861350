WITH transfers AS {{ stage_transfers }},
fact AS {{ build_transfer_fact }},
null_counts AS (
    SELECT 'stg_transfers' AS model_name, count(*) - count(COLUMNS(*))
    FROM (SELECT tx_hash, log_index, block_time, block_date, source_chain, sending_asset_id,
                 is_native_token, bridge_name FROM transfers)
    UNION ALL BY NAME
    SELECT 'fct_transfers_enriched' AS model_name, count(*) - count(COLUMNS(*))
    FROM (SELECT tx_hash, log_index, block_time, block_date, source_chain, sending_asset_id,
                 is_native_token, bridge_name, volume_usd FROM fact)
    UNION ALL BY NAME
    SELECT 'stg_token_prices' AS model_name, count(*) - count(COLUMNS(* EXCLUDE (raw_address)))
    FROM {{ stage_token_prices }}
    UNION ALL BY NAME
    SELECT 'stg_eur_rates' AS model_name, count(*) - count(COLUMNS(* EXCLUDE (eur_usd_rate)))
    FROM {{ stage_eur_rates }}
    UNION ALL BY NAME
    SELECT 'stg_fear_greed' AS model_name, count(*) - count(COLUMNS(*))
    FROM {{ stage_fear_greed }}
    UNION ALL BY NAME
    SELECT 'agg_daily_volume_by_chain' AS model_name, count(*) - count(COLUMNS(*))
    FROM (SELECT source_chain, block_date, transfer_count FROM {{ daily_volume_by_chain }})
    UNION ALL BY NAME
    SELECT 'agg_daily_volume_by_bridge' AS model_name, count(*) - count(COLUMNS(*))
    FROM (SELECT bridge_name, block_date, transfer_count FROM {{ daily_volume_by_bridge }})
    UNION ALL BY NAME
    SELECT 'agg_daily_volume_by_integrator' AS model_name, count(*) - count(COLUMNS(*))
    FROM (SELECT integrator, block_date, transfer_count FROM {{ daily_volume_by_integrator }})
),
repeated AS {{ duplicate_key_violations }},
unaccepted AS {{ accepted_value_violations }},
results AS (
    SELECT model_name, column_name, 'not_null' AS check_type, failures
    FROM (UNPIVOT null_counts ON COLUMNS(* EXCLUDE (model_name))
          INTO NAME column_name VALUE failures)
    UNION ALL
    SELECT model, tested, 'unique', (SELECT count(*) FROM repeated WHERE model_name = model)
    FROM (VALUES ('stg_eur_rates', 'rate_date'), ('stg_fear_greed', 'fear_greed_date'))
         tests(model, tested)
    UNION ALL
    SELECT model, tested, 'accepted_values',
           (SELECT count(*) FROM unaccepted WHERE column_name = tested)
    FROM (VALUES ('stg_transfers', 'source_chain'), ('stg_fear_greed', 'fear_greed_label'))
         tests(model, tested)
)
SELECT *, CASE WHEN failures = 0 THEN 'PASS'
               WHEN column_name = 'volume_usd' THEN 'WARN'
               ELSE 'ERROR' END AS status
FROM results
