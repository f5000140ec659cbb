SELECT date, hour, string_split(aircraft_model, ' ')[1] AS aircraft_manufacturer,
       count(DISTINCT id) AS flights_number
FROM {{ clean_flights }}
GROUP BY date, hour, aircraft_manufacturer
QUALIFY row_number() OVER (
    PARTITION BY date, hour ORDER BY flights_number DESC, aircraft_manufacturer
) = 1
