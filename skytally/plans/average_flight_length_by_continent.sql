SELECT * EXCLUDE (date, hour)
FROM {{ mean_regional_distances }} SEMI JOIN {{ latest_snapshot }} USING (date, hour)
