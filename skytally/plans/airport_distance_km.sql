SELECT response_id, origin_airport_iata, destination_airport_iata,
       {{ great_circle_km }} AS distance_km
FROM flight_details
LEFT JOIN {{ located_airports }} a ON a.iata = origin_airport_iata
LEFT JOIN {{ located_airports }} b ON b.iata = destination_airport_iata
