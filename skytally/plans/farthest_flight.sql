SELECT date, hour, id, aircraft_model, airline_name, origin_airport_name, destination_airport_name,
       distance_origine_destination_airports_km
FROM {{ clean_flights }}
QUALIFY row_number() OVER (
    PARTITION BY date, hour
    ORDER BY distance_origine_destination_airports_km DESC, id, aircraft_model, airline_name,
             origin_airport_name, destination_airport_name
) = 1
