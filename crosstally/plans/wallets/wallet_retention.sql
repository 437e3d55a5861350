WITH activity AS (
    SELECT lower(evt_tx_from) AS wallet, date_trunc('week', evt_block_date)::DATE AS active_week,
           min(active_week) OVER (PARTITION BY wallet) AS cohort_week
    FROM raw_transfers
    WHERE evt_tx_from IS NOT NULL AND evt_block_date IS NOT NULL
),
cohorts AS (SELECT cohort_week, count(DISTINCT wallet) AS cohort_size FROM activity GROUP BY 1)
SELECT cohort_week, ((active_week - cohort_week) // 7)::INT AS weeks_since,
       count(DISTINCT wallet) AS active_wallets, cohort_size,
       active_wallets / cohort_size AS retention_rate
FROM activity JOIN cohorts USING (cohort_week)
GROUP BY 1, 2, 4
