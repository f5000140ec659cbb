WITH steps AS (
    SELECT id, fetched_at, response_id, destination_airport_iata AS code,
           code <> lag(code) OVER (PARTITION BY id ORDER BY fetched_at, response_id) AS changed
    FROM {{ details_rows }}
    WHERE id NOT IN ('', 'N/A') AND code NOT IN ('', 'N/A')
),
diverted AS (
    SELECT id,
           first(code ORDER BY fetched_at, response_id) AS planned_iata,
           last(code ORDER BY fetched_at, response_id) AS final_iata,
           count(*) FILTER (changed) AS changes,
           min(fetched_at) FILTER (changed) AS changed_at
    FROM steps
    GROUP BY id
    HAVING changes > 0
)
SELECT diverted.*, {{ great_circle_km }} AS shift_km
FROM diverted
LEFT JOIN {{ located_airports }} a ON a.iata = planned_iata
LEFT JOIN {{ located_airports }} b ON b.iata = final_iata
