WITH RECURSIVE
coded AS (FROM {{ clean_flights }} WHERE airline_icao IS NOT NULL),
names AS (SELECT DISTINCT airline_icao, airline_name FROM coded),
reach AS (
    SELECT airline_icao, airline_icao AS root FROM names
    UNION
    SELECT other.airline_icao, root
    FROM reach JOIN names USING (airline_icao) JOIN names other USING (airline_name)
),
families AS (SELECT airline_icao, min(root) AS group_icao FROM reach GROUP BY ALL)
SELECT airline_icao, group_icao, group_codes, group_flights
FROM families
JOIN (
    SELECT group_icao, count(DISTINCT airline_icao) AS group_codes,
           count(DISTINCT id) AS group_flights
    FROM coded JOIN families USING (airline_icao)
    GROUP BY ALL
) USING (group_icao)
