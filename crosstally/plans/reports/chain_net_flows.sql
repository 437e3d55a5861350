WITH moves AS (
    SELECT source_chain, block_date, volume_eur,
           (SELECT min(chain_name) FROM chain_ids WHERE chain_id = destination_chain_id) AS target
    FROM {{ valued_transfers }}
    WHERE volume_eur IS NOT NULL AND source_chain IN (SELECT chain_name FROM chain_ids)
),
days AS (
    SELECT chain_name, block_date,
           sum(if(chain_name = target, volume_eur, 0)) AS inflow_eur,
           sum(if(chain_name = source_chain, volume_eur, 0)) AS outflow_eur,
           inflow_eur - outflow_eur AS net_flow_eur
    FROM (SELECT *, unnest([source_chain, target]) AS chain_name FROM moves)
    WHERE source_chain != target
    GROUP BY 1, 2
)
SELECT *, sum(net_flow_eur) OVER (PARTITION BY chain_name ORDER BY block_date) AS cumulative_net_eur
FROM days
