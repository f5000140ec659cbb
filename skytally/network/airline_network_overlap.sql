WITH networks AS (
    SELECT *, count(*) OVER (PARTITION BY airline_icao) AS routes
    FROM (SELECT DISTINCT airline_icao, airport_a, airport_b FROM {{ legs }})
)
SELECT a.airline_icao AS airline_a, b.airline_icao AS airline_b,
       a.routes AS routes_a, b.routes AS routes_b, count(*) AS shared_routes,
       count(*) / (a.routes + b.routes - count(*)) AS overlap
FROM networks a JOIN networks b USING (airport_a, airport_b)
WHERE a.airline_icao < b.airline_icao
GROUP BY a.airline_icao, b.airline_icao, a.routes, b.routes
