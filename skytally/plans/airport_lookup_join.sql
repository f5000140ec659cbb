SELECT response_id, id, origin_airport_iata, destination_airport_iata,
       a.latitude AS origin_latitude, a.longitude AS origin_longitude,
       b.latitude AS destination_latitude, b.longitude AS destination_longitude
FROM flight_details
JOIN {{ located_airports }} a ON a.iata = origin_airport_iata
JOIN {{ located_airports }} b ON b.iata = destination_airport_iata
