WITH newest AS (
    SELECT DISTINCT ON (chain, raw_address) chain, raw_address, response_id
    FROM price_responses
    WHERE status = 200
    ORDER BY fetched_at DESC, response_id DESC
)
SELECT r.chain, r.token_address, r.raw_address, p.price_time::DATE AS price_date, p.price_usd
FROM {{ plan_price_requests }} r
JOIN newest USING (chain, raw_address)
JOIN {{ price_points }} p USING (response_id)
WHERE r.skip_reason IS NULL
