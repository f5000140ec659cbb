WITH snapshots AS (
    SELECT date, hour, list_distinct(list(id)) AS ids,
           coalesce(lag(ids) OVER (ORDER BY date, hour), []) AS ids_before
    FROM {{ clean_flights }}
    GROUP BY date, hour
)
SELECT date, hour, len(ids) - continued AS appeared, continued, len(ids_before) - continued AS ended
FROM (SELECT *, len(list_intersect(ids, ids_before)) AS continued FROM snapshots)
