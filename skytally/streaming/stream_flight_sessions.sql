WITH marked AS (
    SELECT *,
           observed_at > INTERVAL 3 HOURS
               + lag(observed_at) OVER (PARTITION BY id ORDER BY observed_at) AS lost
    FROM (SELECT DISTINCT * FROM {{ feed_rows }})
    WHERE id NOT IN ('', 'N/A')
)
SELECT id, min(observed_at) AS first_seen, max(observed_at) AS last_seen, count(*) AS sightings,
       max(altitude) AS max_altitude
FROM (
    SELECT *, count(*) FILTER (lost) OVER (PARTITION BY id ORDER BY observed_at) AS gaps FROM marked
)
GROUP BY id, gaps
