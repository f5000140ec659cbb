WITH usable AS MATERIALIZED (
    SELECT *, string_split(header, '|') AS names
    FROM {{ split_lines }}
    WHERE date IS NOT NULL
      AND list_contains(names, 'id')
      AND list_unique(names) = len(names)
      AND len(fields) = len(names)
)
SELECT file_path, line_no,
       cells['id'] AS id,
       cells['aircraft_model'] AS aircraft_model,
       cells['airline_icao'] AS airline_icao,
       cells['airline_name'] AS airline_name,
       cells['origin_airport_iata'] AS origin_airport_iata,
       cells['origin_airport_name'] AS origin_airport_name,
       cells['destination_airport_iata'] AS destination_airport_iata,
       cells['destination_airport_name'] AS destination_airport_name,
       cells['origin_airport_continent'] AS origin_airport_continent,
       cells['destination_airport_continent'] AS destination_airport_continent,
       cells['distance_origine_destination_airports_km']
           AS distance_origine_destination_airports_km,
       cells['altitude'] AS altitude,
       date, hour
FROM (
    SELECT *, map(names, [nullif(nullif(cell, 'N/A'), '') FOR cell IN fields]) AS cells FROM usable
)
