SELECT id,
       min(seen) OVER (PARTITION BY id) AS first_seen,
       seen AS last_seen,
       count(DISTINCT seen) OVER (PARTITION BY id) AS snapshots,
       airline_icao, origin_airport_iata, destination_airport_iata
FROM (SELECT *, date + to_hours(hour) AS seen FROM {{ clean_flights }} WHERE id IS NOT NULL)
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY seen DESC, airline_icao, origin_airport_iata, destination_airport_iata
) = 1
