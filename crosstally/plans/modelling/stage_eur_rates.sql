SELECT rate_date, eur_usd_rate, usd_to_eur
FROM raw_eur_rates
WHERE usd_to_eur IS NOT NULL
