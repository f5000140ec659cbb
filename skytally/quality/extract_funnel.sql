SELECT date, hour, count(*) AS feed_rows,
       count(*) FILTER (verdict = 'no_details') AS no_details,
       count(*) FILTER (verdict = 'sentinel') AS sentinel,
       count(*) FILTER (verdict = 'unknown_airport') AS unknown_airport,
       count(*) FILTER (verdict = 'null_timezone') AS null_timezone,
       count(*) FILTER (verdict = 'accepted') AS accepted
FROM {{ enriched_listings }}
GROUP BY ALL
