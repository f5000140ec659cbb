SELECT date, origin_airport_continent, destination_airport_continent,
       count(DISTINCT id) AS flights_number, count(DISTINCT airline_icao) AS airlines,
       flights_number / sum(flights_number) OVER (PARTITION BY date, origin_airport_continent)
           AS origin_share
FROM {{ clean_flights }}
WHERE id IS NOT NULL
  AND origin_airport_continent IS NOT NULL
  AND destination_airport_continent IS NOT NULL
GROUP BY date, origin_airport_continent, destination_airport_continent
