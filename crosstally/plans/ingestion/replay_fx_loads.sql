WITH documents AS (
    SELECT response_id,
           [[trim(f, '"') FOR f IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)]
            FOR line IN regexp_split_to_array(body, '\r?\n')] AS records
    FROM fx_responses
    WHERE status = 200
),
cells AS (
    SELECT response_id,
           record[list_position(header, 'TIME_PERIOD')] AS written_date,
           try_cast(record[list_position(header, 'OBS_VALUE')] AS DOUBLE) AS eur_usd_rate
    FROM (SELECT response_id, records[1] AS header, unnest(records[2:]) AS record FROM documents)
),
quotes AS (
    SELECT response_id, try_cast(written_date AS DATE) AS rate_date, eur_usd_rate
    FROM cells
    WHERE rate_date::VARCHAR = written_date AND isfinite(eur_usd_rate) AND eur_usd_rate != 0
)
SELECT *, 1 / eur_usd_rate AS usd_to_eur, false AS is_fallback
FROM quotes
UNION ALL
SELECT response_id, DATE '2026-01-25' + unnest(range(22))::INT, 1.082e0, 1 / 1.082e0, true
FROM fx_responses
ANTI JOIN quotes USING (response_id)
