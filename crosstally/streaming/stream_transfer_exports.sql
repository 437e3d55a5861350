WITH raw_transfers AS {{ load_transfers }}
FROM {{ dedup_transfers }}
