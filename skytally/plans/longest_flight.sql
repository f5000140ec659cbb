SELECT * EXCLUDE (date, hour)
FROM {{ farthest_flight }} SEMI JOIN {{ latest_snapshot }} USING (date, hour)
