-- The exact counts that the daily sketches estimate.
SELECT DISTINCT airline_icao, date, count(DISTINCT id) OVER (
    PARTITION BY airline_icao ORDER BY date RANGE INTERVAL 2 DAYS PRECEDING
) AS flights
FROM {{ clean_flights }}
WHERE id IS NOT NULL AND airline_icao IS NOT NULL
