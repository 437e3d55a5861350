WITH events AS {{ dedup_transfers }},
amounts AS (
    WITH raw_transfers AS (FROM events)
    SELECT chain, payload,
           nullif(regexp_extract(payload ->> 'minAmount', '^[0-9]{1,78}$'), '')::BIGNUM AS amount
    FROM {{ transfer_payloads }}
)
SELECT chain AS source_chain, lower(payload ->> 'sendingAssetId') AS sending_asset_id_raw,
       count(*) AS transfer_count, count(amount) AS usable_count,
       sum(amount)::VARCHAR AS total_amount, max(amount)::VARCHAR AS max_amount
FROM amounts
GROUP BY ALL
