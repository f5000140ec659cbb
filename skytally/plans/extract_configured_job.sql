SELECT nullif(regexp_replace(
           CAST(COLUMNS(* EXCLUDE (date, hour)) AS VARCHAR), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'
       ), ''),
       date, hour
FROM (
    SELECT id, airline_icao, altitude, ground_speed, origin_airport_continent,
           destination_airport_continent, distance_origine_destination_airports_km, date, hour
    FROM {{ enriched_listings }}
    WHERE id <> 'N/A'
      AND airline_icao IS DISTINCT FROM 'N/A'
      AND distance_origine_destination_airports_km IS NOT NULL
      AND origin_airport_timezone_name IS NOT NULL
      AND destination_airport_timezone_name IS NOT NULL
)
