SELECT id, origin_airport_iata, destination_airport_iata, distance_origine_destination_airports_km
FROM {{ clean_flights }}
ORDER BY distance_origine_destination_airports_km DESC, id, origin_airport_iata,
         destination_airport_iata
LIMIT 1
