SELECT feed_seq, observed_at, date, hour FROM {{ feed_rows }}
