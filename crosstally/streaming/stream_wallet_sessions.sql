WITH moments AS (
    SELECT lower(evt_tx_from) AS wallet, evt_block_time AS moment,
           count(DISTINCT (evt_tx_hash, evt_index)) AS actions,
           moment > lag(moment) OVER (PARTITION BY wallet ORDER BY moment) + INTERVAL 30 MINUTE
               AS follows_pause
    FROM raw_transfers
    WHERE COLUMNS(['evt_tx_from', 'evt_tx_hash', 'evt_index', 'evt_block_time']) IS NOT NULL
    GROUP BY 1, 2
)
SELECT wallet, min(moment) AS session_start, max(moment) AS session_end,
       sum(actions)::BIGINT AS action_count
FROM (
    SELECT *, count(*) FILTER (follows_pause) OVER (PARTITION BY wallet ORDER BY moment) AS nth
    FROM moments
)
GROUP BY wallet, nth
