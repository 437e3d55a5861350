SELECT chain, count(*) AS transfer_count
FROM raw_transfers
GROUP BY ALL
