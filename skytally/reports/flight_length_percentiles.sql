SELECT continent, count(*) AS flights_number, avg(km) AS average_km,
       list(km ORDER BY km)[(50 * count(*) + 99) // 100] AS p50_km,
       list(km ORDER BY km)[(90 * count(*) + 99) // 100] AS p90_km,
       list(km ORDER BY km)[(99 * count(*) + 99) // 100] AS p99_km,
       max(km) AS max_km
FROM (
    SELECT continent, id, max(distance_origine_destination_airports_km) AS km
    FROM {{ regional_filter }}
    GROUP BY ALL
)
WHERE id IS NOT NULL AND km IS NOT NULL
GROUP BY continent
