SELECT date, hour, airline_icao, airline_name, count(DISTINCT id) AS flights_number
FROM {{ sentinel_to_null }}
GROUP BY ALL
