WITH codes AS (
    SELECT iata, count(DISTINCT id) FILTER (id NOT IN ('', 'N/A')) AS flights_number,
           translate(
               trim(iata, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
           ) AS tidied
    FROM (
        SELECT id, unnest([origin_airport_iata, destination_airport_iata]) AS iata
        FROM flight_details
    ) ANTI JOIN {{ located_airports }} USING (iata)
    WHERE iata NOT IN ('', 'N/A')
    GROUP BY iata
)
SELECT iata,
       CASE WHEN iata IN (SELECT iata FROM airports) THEN 'bad_coordinates' ELSE 'absent' END
           AS problem,
       flights_number,
       CASE WHEN tidied <> iata AND tidied IN (SELECT iata FROM airports) THEN tidied END
           AS suggested_iata
FROM codes
