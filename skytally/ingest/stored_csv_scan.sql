WITH judged AS (
    SELECT *,
           CASE WHEN date IS NULL THEN 'bad_path'
                WHEN string_split(header, '|') IS DISTINCT FROM [
                    'id', 'aircraft_model', 'airline_icao', 'airline_name', 'origin_airport_iata',
                    'origin_airport_name', 'destination_airport_iata', 'destination_airport_name',
                    'origin_airport_continent', 'destination_airport_continent',
                    'distance_origine_destination_airports_km'
                ] THEN 'bad_header'
                WHEN len(fields) IS DISTINCT FROM 11 THEN 'bad_record'
                ELSE 'ok'
           END AS status,
           CASE WHEN status = 'ok' THEN [nullif(nullif(cell, 'N/A'), '') FOR cell IN fields] END
               AS cells
    FROM {{ split_lines }}
)
SELECT file_path, line_no, status,
       cells[1] AS id,
       cells[2] AS aircraft_model,
       cells[3] AS airline_icao,
       cells[4] AS airline_name,
       cells[5] AS origin_airport_iata,
       cells[6] AS origin_airport_name,
       cells[7] AS destination_airport_iata,
       cells[8] AS destination_airport_name,
       cells[9] AS origin_airport_continent,
       cells[10] AS destination_airport_continent,
       CASE WHEN regexp_full_match(cells[11], '[0-9]+(\.[0-9]+)?')
            THEN TRY_CAST(cells[11] AS DOUBLE)
       END AS distance_origine_destination_airports_km,
       CASE WHEN status = 'ok' THEN date END AS date,
       CASE WHEN status = 'ok' THEN hour END AS hour
FROM judged
