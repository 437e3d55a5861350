SELECT * EXCLUDE (response_id)
FROM {{ replay_fx_loads }}
WHERE response_id = (SELECT arg_max(response_id, (fetched_at, response_id)) FROM fx_responses)
UNION ALL
SELECT DATE '2026-01-25' + range::INT, 1.082e0, 1 / 1.082e0, true
FROM range(22)
WHERE NOT EXISTS (FROM fx_responses)
