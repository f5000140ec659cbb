SELECT origin_airport_continent, avg(distance_origine_destination_airports_km) AS average_km
FROM {{ clean_flights }}
GROUP BY ALL
