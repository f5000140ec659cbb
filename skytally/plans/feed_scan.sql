SELECT * EXCLUDE (date, hour) FROM {{ feed_rows }}
