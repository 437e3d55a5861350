WITH symbols AS (
    SELECT DISTINCT ON (1) lower(token_address) AS address, symbol AS listed_symbol
    FROM token_decimals
    ORDER BY decimals DESC NULLS LAST, symbol DESC NULLS LAST
),
quotes AS (
    SELECT chain, listed_symbol, price_date, price_usd
    FROM {{ daily_token_prices }}
    JOIN symbols ON address = token_address
),
named AS (
    SELECT v.*, coalesce(listed_symbol, if(is_native_token, native_symbol, NULL)) AS symbol
    FROM {{ valued_transfers }} v
    LEFT JOIN symbols ON address = token_address
    LEFT JOIN chain_native_tokens ON chain_name = source_chain
),
with_peers AS (
    SELECT *, (
        SELECT median(q.price_usd)
        FROM quotes q
        WHERE listed_symbol = symbol AND price_date = block_date AND chain != source_chain
    ) AS peer_price_usd
    FROM named
)
SELECT source_chain, symbol, block_date, peer_price_usd, count(*) AS transfer_count,
       count(volume_usd) AS priced_count, sum(volume_eur) AS priced_volume_eur,
       count(*) FILTER (estimate <= 1e8) AS recovered_count,
       sum(estimate) FILTER (estimate <= 1e8) AS recovered_volume_usd,
       recovered_volume_usd * max(usd_to_eur) AS recovered_volume_eur,
       count(*) FILTER (estimate > 1e8) AS implausible_count
FROM (
    SELECT *, if(price_usd IS NULL, amount_adjusted * peer_price_usd, NULL) AS estimate
    FROM with_peers
)
GROUP BY source_chain, symbol, block_date, peer_price_usd
