WITH crossings AS (
    SELECT *, floor(ln(volume_usd) / ln(1.1::DOUBLE)) AS band
    FROM {{ valued_transfers }} JOIN chain_ids ON chain_name = source_chain
    WHERE chain_id != destination_chain_id AND volume_usd > 0 AND isfinite(volume_usd)
), latest AS (
    SELECT DISTINCT ON (b.tx_hash, b.log_index)
           b.tx_hash, b.log_index, b.block_time, b.sender, b.volume_usd,
           a.tx_hash AS outbound_tx_hash, a.log_index AS outbound_log_index,
           a.block_time AS outbound_time, a.volume_usd AS outbound_volume_usd
    FROM crossings a
    JOIN crossings b
        ON a.sender = b.receiver AND a.receiver = b.sender AND abs(a.band - b.band) <= 1
       AND a.chain_id = b.destination_chain_id AND a.destination_chain_id = b.chain_id
       AND a.block_time < b.block_time AND b.block_time <= a.block_time + INTERVAL 24 HOUR
    ORDER BY a.block_time DESC, a.tx_hash, a.log_index
)
SELECT DISTINCT ON (outbound_tx_hash, outbound_log_index) *
FROM latest
WHERE greatest(volume_usd, outbound_volume_usd) <= least(volume_usd, outbound_volume_usd) * 1.1
ORDER BY block_time, tx_hash, log_index
