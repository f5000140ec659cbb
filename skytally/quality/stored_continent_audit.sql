SELECT iata, stored_continent,
       string_split(nullif(nullif(timezone_name, 'N/A'), ''), '/')[1] AS expected_continent,
       count(DISTINCT id) AS flights_number
FROM (
    SELECT id, unnest([origin_airport_iata, destination_airport_iata]) AS iata,
           unnest([origin_airport_continent, destination_airport_continent]) AS stored_continent
    FROM {{ clean_flights }}
)
JOIN airports USING (iata)
WHERE id IS NOT NULL
  AND stored_continent IS NOT NULL
  AND stored_continent IS DISTINCT FROM expected_continent
GROUP BY ALL
