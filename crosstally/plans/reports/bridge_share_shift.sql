WITH shares AS (
    SELECT bridge_name, date_trunc('week', block_date)::DATE AS week_start,
           sum(volume_usd) AS total_volume_usd,
           total_volume_usd / sum(total_volume_usd) OVER (PARTITION BY week_start) AS volume_share
    FROM {{ valued_transfers }}
    WHERE bridge_name IS NOT NULL AND volume_usd > 0
    GROUP BY 1, 2
),
compared AS (
    SELECT *, (
        SELECT sum(if(p.bridge_name = s.bridge_name, p.volume_share, 0))
        FROM shares p
        WHERE p.week_start = s.week_start - 7
    ) AS previous_share
    FROM shares s
)
SELECT *, volume_share - previous_share AS share_change,
       (rank() OVER (PARTITION BY week_start ORDER BY total_volume_usd DESC))::INT AS volume_rank,
       sum(volume_share ** 2) OVER (PARTITION BY week_start) AS week_concentration
FROM compared
