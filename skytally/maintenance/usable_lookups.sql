SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(fetched_at)) AS fetched_at)
FROM airport_lookups
WHERE iata NOT IN ('', 'N/A') AND {{ is_on_earth }}
