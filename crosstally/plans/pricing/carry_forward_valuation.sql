SELECT DISTINCT ON (tx_hash, log_index)
       tx_hash, log_index, block_date, price_date, (block_date - price_date)::INT AS price_age_days,
       p.price_usd, amount_adjusted * p.price_usd AS volume_usd
FROM {{ valued_transfers }} t
LEFT JOIN {{ daily_token_prices }} p
    ON p.chain = source_chain AND p.token_address = t.token_address
   AND price_date BETWEEN block_date - 7 AND block_date
ORDER BY price_date DESC
