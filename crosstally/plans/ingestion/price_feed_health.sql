WITH graded AS (
    SELECT *, CASE
        WHEN points > 0 THEN 'ok'
        WHEN status = 200 AND (if(json_valid(body), body, '{}') -> 'prices') = '[]'
            THEN 'empty series'
        WHEN status = 200 THEN 'malformed body'
        WHEN status = 404 THEN 'unknown token'
        WHEN status = 429 THEN 'rate limited'
        WHEN status IS NULL THEN 'timeout'
        ELSE 'other error' END AS outcome
    FROM price_responses
    LEFT JOIN (SELECT response_id, count(*) AS points FROM {{ price_points }} GROUP BY 1)
    USING (response_id)
)
SELECT fetched_at::DATE AS fetch_date, chain, outcome, count(*) AS response_count,
       count(DISTINCT lower(token_address)) AS token_count,
       coalesce(sum(points), 0)::BIGINT AS point_count
FROM graded
GROUP BY ALL
