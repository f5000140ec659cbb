SELECT feed_seq, id, observed_at, verdict AS reason
FROM {{ enriched_listings }}
WHERE verdict <> 'accepted'
