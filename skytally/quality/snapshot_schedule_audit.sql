WITH present AS (SELECT date + to_hours(hour) AS taken, count(*) AS n FROM flight GROUP BY ALL),
     hours AS (
         SELECT unnest(generate_series(min(taken), max(taken), INTERVAL 1 HOUR)) AS taken
         FROM present
     )
SELECT CAST(taken AS DATE) AS date, CAST(hour(taken) AS INTEGER) AS hour,
       coalesce(n, 0) AS row_count,
       CASE WHEN n IS NULL THEN 'missing'
            WHEN hour(taken) % 2 = 1 THEN 'off_schedule'
            WHEN n < (SELECT median(n) / 2 FROM present) THEN 'thin'
            ELSE 'ok'
       END AS status
FROM hours LEFT JOIN present USING (taken)
WHERE n IS NOT NULL OR hour(taken) % 2 = 0
