SELECT f.source_chain, f.block_date, f.transfer_count AS fact_rows,
       coalesce(e.transfer_count, 0) AS event_count, fact_rows - event_count AS extra_rows,
       f.total_volume_usd AS fact_volume_usd, e.total_volume_usd AS event_volume_usd,
       fact_volume_usd / nullif(event_volume_usd, 0) AS inflation_factor
FROM {{ daily_volume_by_chain }} f
LEFT JOIN {{ chain_day_totals }} e
    ON e.source_chain IS NOT DISTINCT FROM f.source_chain
   AND e.block_date IS NOT DISTINCT FROM f.block_date
