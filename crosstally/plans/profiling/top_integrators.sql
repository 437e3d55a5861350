SELECT payload ->> 'integrator' AS integrator, count(*) AS transfer_count
FROM {{ transfer_payloads }}
GROUP BY ALL
ORDER BY transfer_count DESC, integrator NULLS LAST
LIMIT 15
