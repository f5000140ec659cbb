-- What the default statement, the daily overview, returns.
SELECT date, count(DISTINCT id) AS flights_number,
       max(distance_origine_destination_airports_km) AS longest_km
FROM {{ clean_flights }}
GROUP BY ALL
