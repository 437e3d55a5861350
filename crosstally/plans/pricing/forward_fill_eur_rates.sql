WITH observed AS (
    SELECT rate_date AS observed_date, avg(usd_to_eur) AS usd_to_eur
    FROM raw_eur_rates
    WHERE rate_date IS NOT NULL AND usd_to_eur IS NOT NULL
    GROUP BY 1
),
calendar AS (
    SELECT unnest(generate_series(min(observed_date), DATE '2026-02-15', INTERVAL 1 DAY))::DATE
        AS rate_date
    FROM observed
)
SELECT rate_date, usd_to_eur, observed_date, (rate_date - observed_date)::INT AS age_days
FROM calendar
ASOF JOIN observed ON rate_date >= observed_date
