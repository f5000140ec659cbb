SELECT airline_icao, origin_airport_iata, destination_airport_iata,
       CASE WHEN bool_and(recent) THEN 'opened' ELSE 'dropped' END AS status,
       count(DISTINCT id) AS flights_number, min(date) AS first_date, max(date) AS last_date
FROM (SELECT *, date > (SELECT max(date) - 3 FROM flight) AS recent FROM {{ legs }})
WHERE airline_icao IS NOT NULL
GROUP BY ALL
HAVING count(DISTINCT recent) = 1
