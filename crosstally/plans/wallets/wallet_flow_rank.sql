WITH edges AS (
    SELECT sender, receiver,
           sum(volume_usd) / sum(sum(volume_usd)) OVER (PARTITION BY sender) AS share
    FROM {{ valued_transfers }}
    WHERE volume_usd > 0 AND sender != receiver AND sender != '' AND receiver != ''
    GROUP BY 1, 2
),
wallets AS (
    SELECT wallet, count(*) FILTER (wallet = receiver) AS payer_count,
           count(*) FILTER (wallet = sender) AS payee_count, count(*) OVER () AS n
    FROM (SELECT *, unnest([sender, receiver]) AS wallet FROM edges)
    GROUP BY 1
)
FROM (
    WITH RECURSIVE ranks AS (
        SELECT 0 AS step, wallet, 1 / n AS flow_rank FROM wallets
        UNION ALL
        SELECT step + 1, wallet, 0.15 / n + 0.85 * (
            coalesce(inflow, 0) + sum(if(payee_count = 0, flow_rank, 0)) OVER () / n
        )
        FROM ranks
        JOIN wallets USING (wallet)
        LEFT JOIN (
            SELECT receiver, sum(flow_rank * share) AS inflow
            FROM ranks JOIN edges ON sender = wallet
            GROUP BY 1
        ) ON receiver = wallet
        WHERE step < 20
    )
    SELECT wallet, flow_rank, payer_count, payee_count
    FROM ranks JOIN wallets USING (wallet)
    WHERE step = 20
)
