SELECT DISTINCT ON (evt_tx_hash, evt_index) *
FROM raw_transfers
WHERE evt_tx_hash IS NOT NULL AND evt_index IS NOT NULL
ORDER BY loaded_at DESC, COLUMNS(*) DESC NULLS LAST
