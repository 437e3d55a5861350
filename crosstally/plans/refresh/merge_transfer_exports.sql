WITH starting AS {{ dedup_transfers }},
merged AS (
    WITH raw_transfers AS (FROM starting UNION ALL FROM {{ load_transfers }})
    FROM {{ dedup_transfers }}
)
SELECT m.*,
       CASE WHEN s.evt_tx_hash IS NULL THEN 'inserted'
            WHEN m IS DISTINCT FROM s THEN 'updated'
            ELSE 'kept' END AS change_type
FROM merged m
LEFT JOIN starting s ON s.evt_tx_hash = m.evt_tx_hash AND s.evt_index = m.evt_index
