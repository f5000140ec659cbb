SELECT response_id, fetched_at, * EXCLUDE (response_id, fetched_at)
FROM {{ details_rows }}
WHERE 'N/A' IN (
    id, aircraft_model, airline_icao, airline_name, origin_airport_iata, origin_airport_name,
    destination_airport_iata, destination_airport_name
) IS NOT TRUE
