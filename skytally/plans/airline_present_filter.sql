SELECT * FROM {{ clean_flights }} SEMI JOIN {{ latest_snapshot }} USING (date, hour)
WHERE airline_icao IS NOT NULL AND airline_name IS NOT NULL
