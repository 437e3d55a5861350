SELECT *, total_volume_usd / nullif(day_count, 0) AS volume_usd_per_day,
       transfer_count / nullif(day_count, 0) AS transfers_per_day
FROM (
    SELECT fear_greed_label, count(DISTINCT block_date) AS day_count, count(*) AS transfer_count,
           sum(COLUMNS('^volume_(usd|eur)$')) AS 'total_volume_\1',
           avg(volume_usd) AS avg_volume_usd
    FROM {{ valued_transfers }}
    GROUP BY 1
)
