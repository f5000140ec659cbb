WITH RECURSIVE
usable AS (
    SELECT id, a.iata AS source, b.iata AS target, {{ great_circle_km }} AS length
    FROM {{ legs }}
    JOIN {{ located_airports }} a ON a.iata = origin_airport_iata
    JOIN {{ located_airports }} b ON b.iata = destination_airport_iata
),
hub AS (SELECT source FROM usable GROUP BY source ORDER BY count(DISTINCT id) DESC, source LIMIT 1),
moves AS (
    SELECT source, target, length, 1 AS hop FROM usable
    UNION
    SELECT iata, iata, 0, 0 FROM airports
),
reach AS (
    SELECT source AS iata, 0 AS hops, CAST(0 AS DOUBLE) AS km, true AS improved FROM hub
    UNION ALL
    SELECT target, min(hops + hop), min(km + length),
           min(km + length) IS DISTINCT FROM min(km) FILTER (hop = 0)
    FROM (FROM reach QUALIFY bool_or(improved) OVER ()) JOIN moves ON source = iata
    GROUP BY target
)
SELECT iata, (FROM hub) AS hub_iata, min(hops) AS fewest_legs, min(km) AS shortest_km
FROM reach
GROUP BY iata
