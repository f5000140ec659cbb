WITH named AS (
    FROM {{ clean_flights }} WHERE airline_icao IS NOT NULL AND airline_name IS NOT NULL
)
SELECT airline_icao, airline_name, flights_number,
       first(airline_name) OVER (
           PARTITION BY airline_icao ORDER BY flights_number DESC, airline_name
       ) AS usual_name,
       code_flights
FROM (
    SELECT airline_icao, airline_name, count(DISTINCT id) AS flights_number FROM named GROUP BY ALL
)
JOIN (SELECT airline_icao, count(DISTINCT id) AS code_flights FROM named GROUP BY ALL)
USING (airline_icao)
