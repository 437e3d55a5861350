WITH members AS (
    SELECT evt_block_date, m.key AS field_name,
           CASE WHEN m.type = 'VARCHAR' THEN 'string'
                WHEN m.type IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(m.type) END AS json_type
    FROM (SELECT *, row_number() OVER () AS delivery FROM {{ transfer_payloads }}),
         LATERAL json_each(payload) m
    QUALIFY m.id = max(m.id) OVER (PARTITION BY delivery, m.key)
    UNION ALL
    SELECT evt_block_date, NULL, 'invalid'
    FROM {{ transfer_payloads }}
    WHERE payload IS NULL
)
SELECT field_name, json_type, count(*) AS row_count,
       min(evt_block_date) AS first_date, max(evt_block_date) AS last_date
FROM members
GROUP BY ALL
