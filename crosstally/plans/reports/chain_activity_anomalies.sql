WITH events AS (
    SELECT chain, evt_block_date AS block_date, evt_index
    FROM {{ dedup_transfers }}
    WHERE chain IS NOT NULL AND evt_block_date IS NOT NULL
),
calendar AS (
    SELECT chain, unnest(generate_series(
        min(block_date), (SELECT max(block_date) FROM events), INTERVAL 1 DAY
    ))::DATE AS block_date
    FROM events
    GROUP BY 1
),
baselines AS (
    SELECT chain, block_date, count(evt_index) AS transfer_count,
           median(transfer_count::DOUBLE) OVER recent AS baseline_median,
           mad(transfer_count::DOUBLE) OVER recent AS baseline_deviation
    FROM calendar LEFT JOIN events USING (chain, block_date)
    GROUP BY 1, 2
    WINDOW recent AS (
        PARTITION BY chain ORDER BY block_date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING
    )
    QUALIFY count(*) OVER recent = 14
)
SELECT *, CASE
    WHEN abs(transfer_count - baseline_median) <= 5 * greatest(baseline_deviation, 1) THEN 'normal'
    WHEN transfer_count > baseline_median THEN 'spike'
    ELSE 'drop' END AS verdict
FROM baselines
