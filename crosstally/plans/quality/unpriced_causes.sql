WITH prices AS {{ daily_token_prices }},
explained AS (
    SELECT *, CASE
        WHEN price_usd IS NOT NULL THEN 'bad amount'
        WHEN source_chain IS NULL OR token_address IS NULL OR block_date IS NULL THEN 'missing key'
        WHEN NOT EXISTS (FROM prices WHERE chain = source_chain) THEN 'chain not covered'
        WHEN token_address = '0x' || repeat('0', 40) THEN 'no native token mapping'
        WHEN NOT EXISTS (FROM prices WHERE chain = source_chain AND token_address = t.token_address)
            THEN 'token never priced'
        ELSE 'no price that day' END AS cause
    FROM {{ valued_transfers }} t
    WHERE volume_usd IS NULL
)
SELECT source_chain, token_address, cause, count(*) AS transfer_count,
       min(block_date) AS first_date, max(block_date) AS last_date
FROM explained
GROUP BY ALL
