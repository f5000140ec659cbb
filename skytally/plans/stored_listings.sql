-- The accepted feed rows in the flight layout, with their text trimmed as the store keeps it.
SELECT feed_seq,
       nullif(regexp_replace(COLUMNS([
           'id', 'aircraft_model', 'airline_icao', 'airline_name', 'origin_airport_iata',
           'origin_airport_name', 'destination_airport_iata', 'destination_airport_name',
           'origin_airport_continent', 'destination_airport_continent'
       ]), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), ''),
       distance_origine_destination_airports_km, date, hour
FROM {{ enriched_listings }}
WHERE verdict = 'accepted'
