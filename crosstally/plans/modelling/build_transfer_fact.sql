SELECT t.*, p.price_usd, p.decimals,
       t.amount_raw / pow(10, p.decimals) AS amount_adjusted,
       amount_adjusted * p.price_usd AS volume_usd,
       volume_usd * r.usd_to_eur AS volume_eur,
       r.usd_to_eur, r.rate_date AS eur_rate_date, s.* EXCLUDE (fear_greed_date)
FROM {{ stage_transfers }} t
LEFT JOIN {{ stage_token_prices }} p(source_chain, sending_asset_id, raw_address, block_date)
    USING (source_chain, sending_asset_id, block_date)
LEFT JOIN {{ stage_eur_rates }} r ON r.rate_date = t.block_date
LEFT JOIN {{ stage_fear_greed }} s ON s.fear_greed_date = t.block_date
