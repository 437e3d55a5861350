WITH names AS (
    SELECT column_name, name, count(*) AS transfer_count,
           lower(regexp_replace(name, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS folded
    FROM (UNPIVOT {{ stage_transfers }} ON source_chain, bridge_name, integrator
          INTO NAME column_name VALUE name)
    GROUP BY ALL
)
SELECT a.* EXCLUDE (folded), first(b.name ORDER BY b.transfer_count DESC, b.name) AS usual_name
FROM names a
JOIN names b ON a.column_name = b.column_name AND a.folded = b.folded
GROUP BY 1, 2, 3
HAVING a.name != usual_name
