-- What the airlines are clustered by.
SELECT airline_icao, count(DISTINCT id) AS flights_number, avg(km) AS average_km,
       count(*) FILTER (origin_airport_continent = destination_airport_continent) / count(*)
           AS regional_share
FROM (SELECT *, distance_origine_destination_airports_km AS km FROM {{ clean_flights }})
WHERE id IS NOT NULL AND airline_icao IS NOT NULL AND km IS NOT NULL
GROUP BY ALL
