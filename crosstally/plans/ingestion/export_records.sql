-- Every export line that is neither empty nor a header, typed, with its outcome.
WITH split AS (
    SELECT *, regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS written
    FROM transfer_csv_lines
    WHERE line_text != '' AND split_part(line_text, ',', 1) NOT IN ('bridgeData', '"bridgeData"')
),
records AS (
    SELECT *, [nullif(if(w[1] = '"', replace(w[2:-2], '""', '"'), w), '') FOR w IN written] AS f
    FROM split
)
SELECT f[1] AS bridgedata, f[2] AS chain, f[3] AS contract_address,
       try_cast(f[4] AS DATE) AS evt_block_date,
       try_cast(f[5] AS TIMESTAMP) AS evt_block_time,
       try_cast(regexp_extract(f[6], '^[+-]?\d+$') AS BIGINT) AS evt_block_number,
       try_cast(regexp_extract(f[7], '^[+-]?\d+$') AS BIGINT) AS evt_index,
       f[8] AS evt_tx_hash, f[9] AS evt_tx_from, f[10] AS evt_tx_to,
       try_cast(regexp_extract(f[11], '^[+-]?\d+$') AS BIGINT) AS evt_tx_index,
       loaded_at, file_name,
       CASE WHEN array_to_string(written, ',') != line_text THEN 'broken quoting'
            WHEN len(written) != 11 THEN 'wrong number of fields'
            WHEN f[4] IS DISTINCT FROM strftime(evt_block_date, '%Y-%m-%d')
                THEN 'unreadable evt_block_date'
            WHEN f[5] IS DISTINCT FROM strftime(evt_block_time, '%Y-%m-%d %H:%M:%S')
                THEN 'unreadable evt_block_time'
            WHEN f[6] IS NOT NULL AND evt_block_number IS NULL THEN 'unreadable evt_block_number'
            WHEN f[7] IS NOT NULL AND evt_index IS NULL THEN 'unreadable evt_index'
            WHEN f[11] IS NOT NULL AND evt_tx_index IS NULL THEN 'unreadable evt_tx_index'
            ELSE 'loaded' END AS outcome
FROM records
