SELECT DISTINCT airline_icao, date, hour,
       count(DISTINCT id) OVER (PARTITION BY airline_icao, date, hour) AS flights_number,
       count(DISTINCT id) OVER (
           PARTITION BY airline_icao ORDER BY date + to_hours(hour)
           RANGE BETWEEN INTERVAL 23 HOURS PRECEDING AND CURRENT ROW
       ) AS flights_24h
FROM {{ clean_flights }}
WHERE id IS NOT NULL AND airline_icao IS NOT NULL
