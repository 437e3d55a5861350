SELECT * FROM {{ chain_day_totals }}
