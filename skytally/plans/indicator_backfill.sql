SELECT date, hour, 'airline_with_most_flights' AS indicator, NULL AS continent,
       airline_icao AS label, airline_name, CAST(flights_number AS DOUBLE) AS value
FROM {{ busiest_airline }}
UNION ALL
SELECT date, hour, 'airline_with_most_active_regional_flights_by_continent', continent,
       airline_icao, airline_name, flights_number
FROM {{ busiest_regional_airlines }}
UNION ALL
SELECT date, hour, 'longest_flight', NULL, id, NULL, distance_origine_destination_airports_km
FROM {{ farthest_flight }}
UNION ALL
SELECT date, hour, 'average_flight_length_by_continent', continent, NULL, NULL,
       average_flight_length_km
FROM {{ mean_regional_distances }}
UNION ALL
SELECT date, hour, 'aircraft_manufacturer_with_most_active_flights', NULL,
       nullif(aircraft_manufacturer, ''), NULL, flights_number
FROM {{ busiest_manufacturer }}
