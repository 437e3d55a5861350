SELECT transaction_id, count(*) AS event_count,
       min(block_date) AS first_date, max(block_date) AS last_date
FROM {{ staged_events }}
GROUP BY 1
HAVING count(transaction_id) > 1
