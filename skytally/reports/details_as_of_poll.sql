SELECT feed_seq, f.id, observed_at, response_id, fetched_at, aircraft_model, airline_icao,
       origin_airport_iata, destination_airport_iata
FROM {{ feed_rows }} f
LEFT JOIN {{ details_rows }} d ON d.id = f.id AND fetched_at <= observed_at + INTERVAL 15 MINUTES
QUALIFY row_number() OVER (PARTITION BY feed_seq ORDER BY fetched_at DESC, response_id DESC) = 1
