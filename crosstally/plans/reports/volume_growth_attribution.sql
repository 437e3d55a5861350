WITH tokens AS (
    SELECT source_chain, token_address, date_trunc('week', block_date)::DATE AS week_start,
           sum(amount_adjusted) AS quantity, sum(volume_usd) AS usd, sum(volume_eur) AS eur
    FROM {{ valued_transfers }}
    WHERE volume_eur > 0 AND isfinite(volume_eur)
    GROUP BY ALL
),
earlier AS (SELECT * REPLACE (week_start + 7 AS week_start) FROM tokens),
factors AS (
    SELECT source_chain, week_start, sum(t.eur) AS volume_eur, count(e.eur) AS common_tokens,
           sum(e.eur * t.quantity / e.quantity) / sum(e.eur) AS quantity_factor,
           sum(e.eur * t.usd / e.usd) / sum(e.eur * t.quantity / e.quantity) AS price_factor,
           sum(t.eur) FILTER (e.eur IS NOT NULL) / sum(e.eur * t.usd / e.usd) AS currency_factor
    FROM tokens t
    LEFT JOIN earlier e USING (source_chain, token_address, week_start)
    GROUP BY ALL
)
SELECT factors.*, coalesce(eur, 0) AS previous_volume_eur,
       volume_eur / eur / (quantity_factor * price_factor * currency_factor) AS turnover_factor
FROM factors
LEFT JOIN (SELECT source_chain, week_start, sum(eur) AS eur FROM earlier GROUP BY ALL)
    USING (source_chain, week_start)
