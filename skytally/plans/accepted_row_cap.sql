SELECT feed_seq, id, date, hour FROM {{ enriched_listings }}
WHERE verdict = 'accepted'
QUALIFY row_number() OVER (PARTITION BY date, hour ORDER BY feed_seq) <= 100
