-- Every pair of every successful response in which all pairs are well formed.
WITH pairs AS (
    SELECT * EXCLUDE (body), unnest(if(json_valid(body), body, '{}') -> '$.prices[*]') AS pair
    FROM price_responses
    WHERE status = 200
)
SELECT * EXCLUDE (pair),
       epoch_ms(try_cast(pair ->> 0 AS BIGINT)) AS price_time,
       try_cast(pair ->> 1 AS DOUBLE) AS price_usd
FROM pairs
QUALIFY bool_and(coalesce(
    json_array_length(pair) = 2
    AND json_type(pair, '$[0]') IN ('UBIGINT', 'BIGINT')
    AND json_type(pair, '$[1]') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'NULL'), false
)) OVER (PARTITION BY response_id)
