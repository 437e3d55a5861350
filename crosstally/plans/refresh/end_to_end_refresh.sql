WITH raw_transfers AS {{ load_transfers }},
     raw_token_prices AS {{ ingest_token_prices }},
     raw_eur_rates AS {{ ingest_eur_rates }},
     raw_fear_greed AS {{ ingest_fear_greed }}
SELECT *, (
    SELECT max(index_value)::INT
    FROM raw_fear_greed
    WHERE index_date = block_date AND index_value BETWEEN 0 AND 100
) AS fear_greed_score
FROM {{ chain_day_totals }}
