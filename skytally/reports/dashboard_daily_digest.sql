WITH stored AS {{ snapshot_csv_round_trip }},
readings AS (WITH flight AS (FROM stored) FROM {{ indicator_backfill }}),
counted AS (
    SELECT *, count(label) OVER (PARTITION BY date, indicator, continent, label) AS alike
    FROM readings
)
SELECT date, indicator, continent, count(*) AS readings,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value,
       first(label ORDER BY alike DESC, label) AS usual_label, max(alike) AS usual_readings,
       max(hour) AS last_hour,
       last(label ORDER BY hour) AS last_label, last(value ORDER BY hour) AS last_value
FROM counted
GROUP BY date, indicator, continent
