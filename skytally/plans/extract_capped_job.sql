SELECT * EXCLUDE (feed_seq) FROM {{ stored_listings }}
QUALIFY row_number() OVER (PARTITION BY date, hour ORDER BY feed_seq) <= 100
