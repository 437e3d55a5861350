SELECT chain, raw_address,
       if(skip_reason IS NULL, token_address, raw_address) AS address,
       coalesce(skip_reason, 'no price data returned') AS reason
FROM {{ plan_price_requests }}
ANTI JOIN {{ ingest_token_prices }} USING (chain, raw_address)
