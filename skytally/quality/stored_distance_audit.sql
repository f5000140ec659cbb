SELECT origin_airport_iata, destination_airport_iata, expected_km, count(*) AS row_count,
       count(*) FILTER (km IS NULL) AS unreadable,
       count(*) FILTER (abs(km - expected_km) > 10) AS mismatched
FROM (
    SELECT origin_airport_iata, destination_airport_iata,
           distance_origine_destination_airports_km AS km, {{ great_circle_km }} AS expected_km
    FROM {{ clean_flights }}
    JOIN {{ located_airports }} a ON a.iata = origin_airport_iata
    JOIN {{ located_airports }} b ON b.iata = destination_airport_iata
)
GROUP BY ALL
