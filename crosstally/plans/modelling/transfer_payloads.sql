-- The raw transfers with their payload, which is null unless it is a JSON object.
SELECT *,
       CASE WHEN json_valid(bridgedata) AND regexp_matches(bridgedata, '^\s*\{')
            THEN bridgedata END AS payload
FROM raw_transfers
