SELECT * FROM {{ valued_transfers }}
