WITH documents AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload END AS document FROM details_json_lines
),
answers AS (
    SELECT line_id, landed_at,
           CASE WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
                WHEN json_type(document, '$.id') IS DISTINCT FROM 'VARCHAR' THEN 'no_id'
                ELSE 'ok'
           END AS status,
           CASE WHEN status = 'ok' THEN document END AS answer
    FROM documents
)
SELECT line_id, landed_at, status,
       CASE json_type(answer, '$.id') WHEN 'VARCHAR'
           THEN answer ->> '$.id' END AS id,
       CASE json_type(answer, '$.aircraft.model') WHEN 'VARCHAR'
           THEN answer ->> '$.aircraft.model' END AS aircraft_model,
       CASE json_type(answer, '$.airline.icao') WHEN 'VARCHAR'
           THEN answer ->> '$.airline.icao' END AS airline_icao,
       CASE json_type(answer, '$.airline.name') WHEN 'VARCHAR'
           THEN answer ->> '$.airline.name' END AS airline_name,
       CASE json_type(answer, '$.origin.iata') WHEN 'VARCHAR'
           THEN answer ->> '$.origin.iata' END AS origin_airport_iata,
       CASE json_type(answer, '$.origin.name') WHEN 'VARCHAR'
           THEN answer ->> '$.origin.name' END AS origin_airport_name,
       CASE json_type(answer, '$.destination.iata') WHEN 'VARCHAR'
           THEN answer ->> '$.destination.iata' END AS destination_airport_iata,
       CASE json_type(answer, '$.destination.name') WHEN 'VARCHAR'
           THEN answer ->> '$.destination.name' END AS destination_airport_name,
       CASE json_type(answer, '$.origin.timezone') WHEN 'VARCHAR'
           THEN answer ->> '$.origin.timezone' END AS origin_airport_timezone_name,
       CASE json_type(answer, '$.destination.timezone') WHEN 'VARCHAR'
           THEN answer ->> '$.destination.timezone' END AS destination_airport_timezone_name,
       CASE json_type(answer, '$.trail') WHEN 'ARRAY'
           THEN json_extract(answer, '$.trail[*]') END AS trail
FROM answers
