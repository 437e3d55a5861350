WITH numbered AS (
    SELECT *, date_trunc('month', block_date)::DATE AS month_start,
           row_number() OVER (
               PARTITION BY sender ORDER BY block_date, block_time NULLS LAST, tx_hash, log_index
           ) AS nth
    FROM {{ valued_transfers }}
    WHERE block_date IS NOT NULL
)
SELECT integrator, month_start, count(*) AS transfer_count,
       count(*) FILTER (has_source_swaps) AS swap_count,
       count(*) FILTER (has_destination_call) AS destination_call_count,
       sum(volume_eur) AS total_volume_eur,
       total_volume_eur / nullif(sum(total_volume_eur) OVER (PARTITION BY month_start), 0)
           AS volume_share,
       count(DISTINCT sender) AS wallet_count, count(sender) FILTER (nth = 1) AS new_wallet_count
FROM numbered
GROUP BY 1, 2
