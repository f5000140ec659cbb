SELECT continent, airline_icao, airline_name, count(DISTINCT id) AS flights_number
FROM {{ regional_filter }}
GROUP BY continent, airline_icao, airline_name
QUALIFY row_number() OVER (
    PARTITION BY continent ORDER BY flights_number DESC, airline_icao, airline_name
) = 1
