SELECT * FROM {{ indicator_backfill }} SEMI JOIN {{ latest_snapshot }} USING (date, hour)
