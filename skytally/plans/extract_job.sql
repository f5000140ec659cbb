SELECT * EXCLUDE (feed_seq) FROM {{ stored_listings }}
