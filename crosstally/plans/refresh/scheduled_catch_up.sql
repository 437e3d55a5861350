-- The first run on a warehouse, to which everything is new.
SELECT 1 AS run_number, *
FROM (
    SELECT max(loaded_at) AS high_water_mark, count(*) AS new_transfer_rows,
           count(DISTINCT [evt_block_date]) AS dates_rebuilt
    FROM raw_transfers
)
POSITIONAL JOIN (
    SELECT count(*) AS fact_rows, sum(volume_eur) AS total_volume_eur FROM {{ build_transfer_fact }}
)
