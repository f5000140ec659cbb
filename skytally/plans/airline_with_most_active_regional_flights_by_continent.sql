SELECT * EXCLUDE (date, hour)
FROM {{ busiest_regional_airlines }} SEMI JOIN {{ latest_snapshot }} USING (date, hour)
