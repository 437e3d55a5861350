SELECT 'source_chain' AS column_name, chain AS bad_value, count(*) AS row_count
FROM raw_transfers
ANTI JOIN chain_platforms USING (chain)
WHERE chain IS NOT NULL
GROUP BY ALL
UNION ALL
SELECT 'fear_greed_label', fear_greed_label, count(*)
FROM {{ stage_fear_greed }}
WHERE fear_greed_label NOT IN ('Extreme Fear', 'Fear', 'Neutral', 'Greed', 'Extreme Greed')
GROUP BY ALL
