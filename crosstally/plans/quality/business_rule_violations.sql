FROM (
    SELECT unnest([
               if(amount_adjusted < 0, 'non_negative_amount', NULL),
               if(block_date != block_time::DATE, 'date_matches_time', NULL),
               if(fear_greed_score NOT BETWEEN 0 AND 100, 'score_in_range', NULL)
           ]) AS rule_name, tx_hash, log_index, source_chain, block_date
    FROM {{ build_transfer_fact }}
)
WHERE rule_name IS NOT NULL
