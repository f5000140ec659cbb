SELECT id, first_seen, last_seen, latitude, longitude, altitude, ground_speed,
       date_trunc('hour', last_seen)
           = (SELECT date_trunc('hour', max(observed_at)) FROM {{ feed_rows }}) AS active
FROM (
    SELECT id, min(observed_at) AS first_seen, max(observed_at) AS last_seen
    FROM {{ feed_rows }}
    WHERE id NOT IN ('', 'N/A')
    GROUP BY id
)
LEFT JOIN (
    SELECT * FROM flight_feed
    WHERE {{ is_on_earth }}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY observed_at DESC, feed_seq DESC) = 1
) USING (id)
