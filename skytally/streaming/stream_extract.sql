SELECT DISTINCT * FROM {{ stored_listings }}
