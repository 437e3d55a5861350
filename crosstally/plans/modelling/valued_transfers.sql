WITH transfers AS (
    SELECT *, lower(tx_from) AS sender, lower(sending_asset_id) AS token_address
    FROM {{ staged_events }}
),
listed AS (
    SELECT lower(token_address) AS address, max(decimals) AS decimals FROM token_decimals GROUP BY 1
),
rates AS (
    SELECT rate_date, avg(usd_to_eur) AS usd_to_eur
    FROM raw_eur_rates
    WHERE rate_date IS NOT NULL AND usd_to_eur IS NOT NULL
    GROUP BY 1
),
moods AS (
    SELECT DISTINCT ON (index_date) *
    FROM raw_fear_greed
    WHERE index_value BETWEEN 0 AND 100
    ORDER BY index_value DESC, value_classification DESC NULLS LAST
)
SELECT tx_hash, log_index, block_time, block_date, source_chain, destination_chain_id, bridge_name,
       integrator, sender, receiver, t.token_address, is_native_token, has_source_swaps,
       has_destination_call,
       if(amount_raw >= 0 AND isfinite(amount_raw), amount_raw, NULL)
           / pow(10, coalesce(l.decimals, 18)) AS amount_adjusted,
       p.price_usd, amount_adjusted * p.price_usd AS volume_usd,
       r.usd_to_eur, volume_usd * r.usd_to_eur AS volume_eur,
       m.index_value::INT AS fear_greed_score, m.value_classification AS fear_greed_label
FROM transfers t
LEFT JOIN listed l ON l.address = t.token_address
LEFT JOIN {{ daily_token_prices }} p
    ON p.chain = source_chain AND p.token_address = t.token_address AND p.price_date = block_date
LEFT JOIN moods m ON m.index_date = block_date
ASOF LEFT JOIN rates r ON block_date >= r.rate_date
