SELECT DISTINCT ON (tx_hash, log_index)
       tx_hash, log_index, block_time, price_time, p.price_usd AS tick_price_usd,
       amount_adjusted * p.price_usd AS intraday_volume_usd, volume_usd AS daily_volume_usd,
       p.price_usd / t.price_usd AS price_ratio
FROM {{ valued_transfers }} t
LEFT JOIN {{ price_ticks }} p
    ON p.chain = source_chain AND p.token_address = t.token_address
   AND price_time BETWEEN block_time - INTERVAL 24 HOUR AND block_time
ORDER BY price_time DESC
