SELECT * FROM {{ distinct_flight_count }}
QUALIFY row_number() OVER (
    PARTITION BY date, hour ORDER BY flights_number DESC, airline_icao, airline_name
) = 1
