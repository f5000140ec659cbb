SELECT origin_airport_continent AS continent,
       CAST(row_number() OVER (
           PARTITION BY origin_airport_continent
           ORDER BY count(DISTINCT id) DESC, airport_a, airport_b
       ) AS INTEGER) AS place,
       airport_a, airport_b,
       count(DISTINCT id) AS flights_number, count(DISTINCT airline_icao) AS airlines
FROM {{ legs }}
WHERE origin_airport_continent = destination_airport_continent
GROUP BY origin_airport_continent, airport_a, airport_b
QUALIFY place <= 10
