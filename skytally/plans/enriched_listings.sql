-- Every feed row with its newest details, continents, distance and verdict.
SELECT f.*, d.* EXCLUDE (id),
       string_split(nullif(nullif(origin_airport_timezone_name, 'N/A'), ''), '/')[1]
           AS origin_airport_continent,
       string_split(nullif(nullif(destination_airport_timezone_name, 'N/A'), ''), '/')[1]
           AS destination_airport_continent,
       round({{ great_circle_km }}, 2) AS distance_origine_destination_airports_km,
       CASE
           WHEN d.id IS NULL THEN 'no_details'
           WHEN 'N/A' IN (
               d.id, aircraft_model, airline_icao, airline_name, origin_airport_iata,
               origin_airport_name, destination_airport_iata, destination_airport_name
           ) THEN 'sentinel'
           WHEN a.iata IS NULL OR b.iata IS NULL THEN 'unknown_airport'
           WHEN origin_airport_timezone_name IS NULL OR destination_airport_timezone_name IS NULL
               THEN 'null_timezone'
           ELSE 'accepted'
       END AS verdict
FROM {{ feed_rows }} f
LEFT JOIN {{ newest_answers }} d ON d.id = f.id
LEFT JOIN {{ located_airports }} a ON a.iata = origin_airport_iata
LEFT JOIN {{ located_airports }} b ON b.iata = destination_airport_iata
