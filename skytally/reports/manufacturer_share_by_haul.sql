SELECT date, string_split(aircraft_model, ' ')[1] AS aircraft_manufacturer,
       count(DISTINCT id) AS flights_number,
       count(DISTINCT id) FILTER (km < 1500) AS short_haul,
       count(DISTINCT id) FILTER (km >= 1500 AND km < 4000) AS medium_haul,
       count(DISTINCT id) FILTER (km >= 4000) AS long_haul,
       flights_number / sum(flights_number) OVER (PARTITION BY date) AS share
FROM (SELECT *, distance_origine_destination_airports_km AS km FROM {{ clean_flights }})
WHERE id IS NOT NULL AND aircraft_model IS NOT NULL AND km IS NOT NULL
GROUP BY date, aircraft_manufacturer
