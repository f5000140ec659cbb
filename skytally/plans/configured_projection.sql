SELECT id, aircraft_model, airline_icao, airline_name, origin_airport_iata, origin_airport_name,
       destination_airport_iata, destination_airport_name, origin_airport_continent,
       destination_airport_continent, distance_origine_destination_airports_km
FROM {{ enriched_listings }}
WHERE verdict = 'accepted'
