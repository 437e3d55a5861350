WITH transfers AS (
    SELECT tx_hash, log_index, sender, receiver, block_time,
           coalesce(volume_usd >= 10000, false) AS is_large
    FROM {{ valued_transfers }}
    WHERE block_time IS NOT NULL AND receiver != ''
)
FROM (
    WITH RECURSIVE traced AS (
        FROM transfers WHERE is_large
        UNION
        SELECT b.*
        FROM transfers b SEMI JOIN traced a ON b.sender = a.receiver AND a.block_time < b.block_time
    )
    SELECT receiver AS wallet, min(block_time) AS reached_at, count(*) AS traced_count,
           bool_or(is_large) AS is_direct
    FROM traced
    GROUP BY 1
)
