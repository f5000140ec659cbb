WITH counts AS (
    SELECT origin_airport_iata AS iata, date, hour, count(DISTINCT id) AS n
    FROM {{ clean_flights }}
    WHERE origin_airport_iata IS NOT NULL
    GROUP BY ALL
),
grid AS (
    SELECT iata, date, hour, coalesce(n, 0) AS flights_number,
           avg(flights_number) OVER (
               PARTITION BY iata, hour
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
           ) AS expected
    FROM (SELECT DISTINCT iata FROM counts)
    CROSS JOIN {{ calendar }}
    LEFT JOIN counts USING (iata, date, hour)
)
SELECT *, (flights_number - expected) / sqrt(greatest(expected, 1)) AS score
FROM grid
WHERE abs(score) > 3
