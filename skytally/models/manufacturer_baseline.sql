-- The held-out flights, each with its label and its airline's commonest training label.
WITH examples AS (
    SELECT id, string_split(min(aircraft_model), ' ')[1] AS label, min(airline_icao) AS airline,
           min(date) < (SELECT max(date) FROM flight) AND label IS NOT NULL AS training
    FROM {{ clean_flights }}
    WHERE id IS NOT NULL
    GROUP BY id
)
SELECT id, label, (
    SELECT label FROM examples seen WHERE training GROUP BY label
    ORDER BY count(*) FILTER (seen.airline = held.airline) DESC,
             CASE WHEN count(*) FILTER (seen.airline = held.airline) = 0 THEN count(*) END DESC,
             label
    LIMIT 1
) AS baseline
FROM examples held
WHERE NOT training
