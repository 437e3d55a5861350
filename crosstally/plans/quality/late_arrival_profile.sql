WITH events AS (
    SELECT chain,
           greatest(floor(epoch(min(loaded_at) - min(evt_block_time)) / 86400), 0)::INT
               AS days_late,
           count(DISTINCT loaded_at) AS deliveries
    FROM raw_transfers
    WHERE evt_tx_hash IS NOT NULL AND evt_index IS NOT NULL AND evt_block_time IS NOT NULL
    GROUP BY chain, evt_tx_hash, evt_index
)
SELECT chain, days_late, count(*) AS event_count,
       count(*) FILTER (deliveries > 1) AS redelivered_count, max(share) AS cumulative_share
FROM (SELECT *, cume_dist() OVER (PARTITION BY chain ORDER BY days_late) AS share FROM events)
GROUP BY ALL
