WITH transfers AS {{ stage_transfers }},
unknown_keys AS (
    SELECT 'source' AS side, source_chain AS missing_key, block_date
    FROM transfers ANTI JOIN chain_ids ON chain_name = source_chain
    UNION ALL
    SELECT 'destination', destination_chain_id::VARCHAR, block_date
    FROM transfers ANTI JOIN chain_ids ON chain_id = destination_chain_id
)
SELECT side, missing_key, count(*) AS row_count,
       min(block_date) AS first_date, max(block_date) AS last_date
FROM unknown_keys
WHERE missing_key IS NOT NULL
GROUP BY ALL
