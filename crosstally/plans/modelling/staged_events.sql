-- The newest version of each event, staged.
WITH events AS {{ dedup_transfers }}
FROM (WITH raw_transfers AS (FROM events) FROM {{ stage_transfers }})
