SELECT *,
       least(origin_airport_iata, destination_airport_iata) AS airport_a,
       greatest(origin_airport_iata, destination_airport_iata) AS airport_b
FROM {{ clean_flights }}
WHERE id IS NOT NULL AND origin_airport_iata <> destination_airport_iata
