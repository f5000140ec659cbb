SELECT * EXCLUDE (date, hour)
FROM {{ busiest_airline }} SEMI JOIN {{ latest_snapshot }} USING (date, hour)
