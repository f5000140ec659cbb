-- Whole millimetres keep the halves exact.
SELECT date, hour, avg(km) AS average_km,
       (sum(CAST(km * 1e6 AS HUGEINT)) // nullif(count(km), 0) + 5000) // 10000 / 100
           AS published_km
FROM (SELECT *, distance_origine_destination_airports_km AS km FROM {{ clean_flights }})
GROUP BY ALL
