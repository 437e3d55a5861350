WITH transfers AS (
    FROM {{ valued_transfers }} WHERE source_chain IS NOT NULL AND block_date IS NOT NULL
),
calendar AS (
    SELECT source_chain, unnest(generate_series(
        min(block_date), (SELECT max(block_date) FROM transfers), INTERVAL 1 DAY
    ))::DATE AS block_date
    FROM transfers
    GROUP BY 1
),
days AS (
    SELECT source_chain, block_date, count(tx_hash) AS transfer_count,
           coalesce(sum(volume_eur), 0) AS volume_eur
    FROM calendar LEFT JOIN transfers USING (source_chain, block_date)
    GROUP BY 1, 2
)
SELECT d.*,
       sum(if(d.block_date - e.block_date < 7, e.volume_eur, 0)) AS trailing_7d_eur,
       sum(if(d.block_date - e.block_date BETWEEN 7 AND 13, e.volume_eur, 0)) AS prior_7d_eur,
       trailing_7d_eur / nullif(prior_7d_eur, 0) AS growth_factor,
       sum(if(last_day(d.block_date) = last_day(e.block_date), e.volume_eur, 0))
           AS month_to_date_eur
FROM days d
JOIN days e ON e.source_chain = d.source_chain AND e.block_date <= d.block_date
GROUP BY 1, 2, 3, 4
