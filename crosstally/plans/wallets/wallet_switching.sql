WITH uses AS (
    SELECT lower(tx_from) AS wallet, block_time, tx_hash, log_index,
           unnest(['bridge', 'integrator']) AS dimension,
           unnest([bridge_name, integrator]) AS to_member
    FROM {{ staged_events }}
    WHERE tx_from IS NOT NULL AND block_time IS NOT NULL
),
moves AS (
    SELECT *, date_trunc('month', block_time)::DATE AS month_start,
           lag(to_member) OVER (
               PARTITION BY dimension, wallet ORDER BY block_time, tx_hash, log_index
           ) AS from_member
    FROM uses
    WHERE to_member IS NOT NULL
)
SELECT dimension, month_start, from_member, to_member, count(*) AS move_count,
       count(DISTINCT wallet) AS wallet_count,
       count(*) / sum(count(*)) OVER (PARTITION BY dimension, month_start, from_member) AS move_share
FROM moves
WHERE from_member IS NOT NULL
GROUP BY dimension, month_start, from_member, to_member
