SELECT block_date, count(*) AS transfer_count,
       count(*) - count(volume_usd) AS unpriced_count,
       count(*) - count(volume_eur) AS missing_eur_count,
       unpriced_count / transfer_count AS unpriced_rate,
       missing_eur_count / transfer_count AS missing_eur_rate
FROM {{ build_transfer_fact }}
GROUP BY 1
