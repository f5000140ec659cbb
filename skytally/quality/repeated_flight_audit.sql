WITH repeated AS (
    SELECT date, hour, id, count(*) AS row_count,
           list(DISTINCT [
               aircraft_model, airline_icao, airline_name, origin_airport_iata, origin_airport_name,
               destination_airport_iata, destination_airport_name, origin_airport_continent,
               destination_airport_continent, distance_origine_destination_airports_km
           ]) AS forms
    FROM {{ sentinel_to_null }}
    WHERE id IS NOT NULL
    GROUP BY ALL
    HAVING count(*) > 1
)
SELECT date, hour, id, row_count, len(forms) AS variants,
       coalesce(array_to_string(list_filter(
           [
               'aircraft_model', 'airline_icao', 'airline_name', 'origin_airport_iata',
               'origin_airport_name', 'destination_airport_iata', 'destination_airport_name',
               'origin_airport_continent', 'destination_airport_continent',
               'distance_origine_destination_airports_km'
           ],
           lambda name, i: list_bool_or([form[i] IS DISTINCT FROM forms[1][i] FOR form IN forms])
       ), ','), '') AS differing_columns
FROM repeated
