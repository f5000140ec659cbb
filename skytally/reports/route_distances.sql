WITH continents AS (
    SELECT iata, string_split(nullif(nullif(timezone_name, 'N/A'), ''), '/')[1] AS continent
    FROM airports
)
SELECT origin_airport_iata, destination_airport_iata,
       here.continent AS origin_airport_continent,
       there.continent AS destination_airport_continent,
       (here.continent = there.continent) IS TRUE AS regional,
       round({{ great_circle_km }}, 2) AS distance_km
FROM (SELECT DISTINCT origin_airport_iata, destination_airport_iata FROM flight_details)
JOIN continents here ON here.iata = origin_airport_iata
JOIN continents there ON there.iata = destination_airport_iata
LEFT JOIN {{ located_airports }} a ON a.iata = origin_airport_iata
LEFT JOIN {{ located_airports }} b ON b.iata = destination_airport_iata
