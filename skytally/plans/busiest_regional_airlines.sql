SELECT date, hour, continent, airline_icao, airline_name, count(DISTINCT id) AS flights_number
FROM {{ regional_filter }}
GROUP BY date, hour, continent, airline_icao, airline_name
QUALIFY row_number() OVER (
    PARTITION BY date, hour, continent ORDER BY flights_number DESC, airline_icao, airline_name
) = 1
