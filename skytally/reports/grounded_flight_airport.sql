WITH grounded AS (
    SELECT DISTINCT feed_seq, id, latitude, longitude
    FROM flight_feed
    WHERE altitude = 0 AND {{ is_on_earth }}
),
candidates AS (
    SELECT feed_seq, iata, {{ great_circle_km }} AS distance_km
    FROM grounded a
    JOIN {{ located_airports }} b ON b.latitude BETWEEN a.latitude - 1 AND a.latitude + 1
)
SELECT feed_seq, id, iata, distance_km
FROM grounded LEFT JOIN (FROM candidates WHERE distance_km <= 25) USING (feed_seq)
QUALIFY row_number() OVER (PARTITION BY feed_seq ORDER BY distance_km, iata) = 1
