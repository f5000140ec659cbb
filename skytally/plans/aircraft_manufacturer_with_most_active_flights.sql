SELECT * EXCLUDE (date, hour)
FROM {{ busiest_manufacturer }} SEMI JOIN {{ latest_snapshot }} USING (date, hour)
