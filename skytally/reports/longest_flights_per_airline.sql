SELECT airline_icao,
       CAST(row_number() OVER (PARTITION BY airline_icao ORDER BY distance_km DESC, id) AS INTEGER)
           AS place,
       id, origin_airport_iata, destination_airport_iata, distance_km
FROM (
    SELECT *, distance_origine_destination_airports_km AS distance_km
    FROM {{ clean_flights }}
    WHERE id IS NOT NULL AND airline_icao IS NOT NULL AND distance_km IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY airline_icao, id
        ORDER BY distance_km DESC, origin_airport_iata, destination_airport_iata
    ) = 1
)
QUALIFY place <= 3
