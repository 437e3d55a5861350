WITH ends AS (
    SELECT DISTINCT unnest([lower(tx_from), receiver]) AS wallet,
           nullif(unnest([receiver, lower(tx_from)]), '') AS other
    FROM {{ stage_transfers }}
),
wallets AS (
    SELECT wallet, count(*) FILTER (other != wallet) > 50 AS is_service
    FROM ends
    WHERE wallet != ''
    GROUP BY 1
),
links AS (
    FROM ends
    WHERE wallet IN (SELECT wallet FROM wallets WHERE NOT is_service)
      AND other IN (SELECT wallet FROM wallets WHERE NOT is_service)
),
labels AS (
    WITH RECURSIVE reach AS (
        SELECT wallet, wallet AS label FROM wallets
        UNION
        SELECT other, label FROM reach JOIN links USING (wallet) WHERE label < other
    )
    SELECT wallet, min(label) AS cluster_id FROM reach GROUP BY 1
)
SELECT wallet, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size, is_service
FROM labels JOIN wallets USING (wallet)
