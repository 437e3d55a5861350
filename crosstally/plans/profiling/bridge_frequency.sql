SELECT payload ->> 'bridge' AS bridge_name, count(*) AS transfer_count
FROM {{ transfer_payloads }}
GROUP BY ALL
