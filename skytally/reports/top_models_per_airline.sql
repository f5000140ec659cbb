SELECT airline_icao,
       CAST(row_number() OVER (
           PARTITION BY airline_icao ORDER BY count(DISTINCT id) DESC, aircraft_model
       ) AS INTEGER) AS place,
       aircraft_model, count(DISTINCT id) AS flights_number
FROM {{ clean_flights }}
WHERE id IS NOT NULL AND airline_icao IS NOT NULL AND aircraft_model IS NOT NULL
GROUP BY airline_icao, aircraft_model
QUALIFY place <= 3
