SELECT continent, airline_icao, airline_name, id, distance_origine_destination_airports_km,
       date, hour
FROM {{ regional_filter }}
