SELECT CAST(3 - grouping(date) - grouping(continent) - grouping(airline_icao) AS INTEGER) AS depth,
       date, continent, airline_icao, count(DISTINCT id) AS flights_number, count(*) AS row_count,
       avg(distance_origine_destination_airports_km) AS average_km
FROM (SELECT *, origin_airport_continent AS continent FROM {{ clean_flights }})
GROUP BY ROLLUP (date, continent, airline_icao)
HAVING count(*) > 0
