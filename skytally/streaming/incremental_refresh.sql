SELECT * FROM {{ indicator_backfill }}
