WITH fixes AS (
    SELECT *, dense_rank() OVER (PARTITION BY id ORDER BY date, hour) AS poll
    FROM {{ feed_rows }}
    WHERE id NOT IN ('', 'N/A') AND {{ is_on_earth }}
    QUALIFY row_number() OVER (
        PARTITION BY id, date, hour ORDER BY observed_at DESC, feed_seq DESC
    ) = 1
)
SELECT *, distance_km / (epoch(observed_at - seen_before) / 3600) AS speed_kmh
FROM (
    SELECT a.id, a.observed_at AS seen_before, b.observed_at, {{ great_circle_km }} AS distance_km
    FROM fixes a JOIN fixes b ON a.id = b.id AND b.poll = a.poll + 1
)
WHERE speed_kmh > 1500
