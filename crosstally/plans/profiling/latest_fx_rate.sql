SELECT rate_date, max(usd_to_eur) AS usd_to_eur
FROM raw_eur_rates
WHERE rate_date = (SELECT max(rate_date) FROM raw_eur_rates WHERE usd_to_eur IS NOT NULL)
GROUP BY ALL
