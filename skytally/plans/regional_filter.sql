SELECT *, origin_airport_continent AS continent
FROM {{ clean_flights }}
WHERE origin_airport_continent = destination_airport_continent
