WITH newest AS (
    SELECT if(json_valid(body), body, '{}') -> '$.data[*]' AS days
    FROM sentiment_responses
    WHERE status = 200
      AND len(days) > 0
      AND len(days) = len([d FOR d IN days IF json_type(d) = 'OBJECT'])
    ORDER BY fetched_at DESC, response_id DESC
    LIMIT 1
)
SELECT epoch_ms(1000 * try_cast(regexp_extract(d ->> 'timestamp', '^-?\d+$') AS BIGINT))::DATE
           AS index_date,
       try_cast(regexp_extract(d ->> 'value', '^-?\d+$') AS BIGINT) AS index_value,
       d ->> 'value_classification' AS value_classification
FROM (SELECT unnest(days) AS d FROM newest)
