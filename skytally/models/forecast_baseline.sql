-- The counts to forecast, each beside the airline's earlier mean for the same hour.
WITH counts AS (
    SELECT airline_icao, date, hour, count(DISTINCT id) AS n
    FROM {{ clean_flights }}
    GROUP BY ALL
),
snapshots AS (SELECT *, date = max(date) OVER () AS held FROM {{ calendar }})
SELECT airline_icao, hour, max(coalesce(n, 0)) FILTER (held) AS actual,
       coalesce(avg(coalesce(n, 0)) FILTER (NOT held), 0) AS baseline
FROM (
    SELECT DISTINCT airline_icao FROM counts JOIN snapshots USING (date, hour)
    WHERE NOT held AND airline_icao IS NOT NULL
)
CROSS JOIN snapshots
LEFT JOIN counts USING (airline_icao, date, hour)
GROUP BY ALL
HAVING bool_or(held)
