WITH RECURSIVE
links AS (
    SELECT DISTINCT airline_icao, unnest([airport_a, airport_b]) AS iata,
           unnest([airport_b, airport_a]) AS neighbour
    FROM {{ legs }}
    WHERE airline_icao IS NOT NULL
),
reach AS (
    SELECT airline_icao, iata, iata AS root FROM links
    UNION
    SELECT airline_icao, neighbour, root
    FROM reach JOIN links USING (airline_icao, iata)
    WHERE root < neighbour
)
SELECT *, count(*) OVER (PARTITION BY airline_icao, component_iata) AS component_size
FROM (SELECT airline_icao, iata, min(root) AS component_iata FROM reach GROUP BY ALL)
