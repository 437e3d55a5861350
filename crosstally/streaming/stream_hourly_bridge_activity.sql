SELECT payload ->> 'bridge' AS bridge_name, date_trunc('hour', evt_block_time) AS hour_start,
       count(DISTINCT (evt_tx_hash, evt_index)) AS transfer_count,
       max(evt_block_time) AS last_event_time
FROM {{ transfer_payloads }}
WHERE evt_tx_hash IS NOT NULL AND evt_index IS NOT NULL
  AND loaded_at <= evt_block_time + INTERVAL 24 HOUR
GROUP BY ALL
