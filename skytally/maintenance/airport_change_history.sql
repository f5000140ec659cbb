WITH compared AS (
    SELECT *,
           (airport_name, latitude, longitude, timezone_name) IS DISTINCT FROM
               lag((airport_name, latitude, longitude, timezone_name))
               OVER (PARTITION BY iata ORDER BY fetched_at, lookup_id) AS changed
    FROM {{ usable_lookups }}
),
numbered AS (
    SELECT *,
           CAST(count_if(changed) OVER (
               PARTITION BY iata ORDER BY fetched_at, lookup_id
           ) AS INTEGER) AS version
    FROM compared
)
SELECT iata, version, airport_name, latitude, longitude, timezone_name,
       min(fetched_at) AS valid_from,
       lead(min(fetched_at)) OVER (PARTITION BY iata ORDER BY version) AS valid_to,
       count(*) AS lookups
FROM numbered
GROUP BY iata, version, airport_name, latitude, longitude, timezone_name
