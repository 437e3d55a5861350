SELECT source_chain, block_date, count(*) AS transfer_count,
       count(amount_adjusted * p.price_usd) AS repriced_count,
       count(amount_adjusted * p.price_usd) FILTER (volume_usd IS NULL) AS newly_priced_count,
       sum(volume_usd) AS old_volume_usd,
       sum(coalesce(amount_adjusted * p.price_usd, volume_usd)) AS new_volume_usd
FROM {{ valued_transfers }} t
LEFT JOIN (FROM {{ upsert_token_prices }} WHERE change_type != 'kept') p
    ON p.chain = source_chain AND p.token_address = t.token_address AND p.price_date = block_date
GROUP BY 1, 2
HAVING repriced_count > 0
