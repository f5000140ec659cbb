SELECT DISTINCT feed_seq, f.id, observed_at, response_id, fetched_at, airline_icao
FROM {{ feed_rows }} f
LEFT JOIN {{ details_rows }} d
    ON d.id = f.id AND fetched_at BETWEEN observed_at AND observed_at + INTERVAL 15 MINUTES
