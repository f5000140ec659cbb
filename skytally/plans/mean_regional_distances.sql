-- Whole millimetres keep the halves exact.
SELECT date, hour, continent,
       (sum(CAST(km * 1e6 AS HUGEINT)) // nullif(count(km), 0) + 5000) // 10000 / 100
           AS average_flight_length_km
FROM (SELECT *, distance_origine_destination_airports_km AS km FROM {{ regional_filter }})
GROUP BY ALL
