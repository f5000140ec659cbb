SELECT *, flights_number / nullif(total_flights, 0) AS share
FROM {{ busiest_airline }}
JOIN (
    SELECT date, hour, count(DISTINCT id) AS total_flights FROM {{ clean_flights }} GROUP BY ALL
) USING (date, hour)
