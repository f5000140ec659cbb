WITH placed AS (
    SELECT date, hour, sequence, airline_icao, count(DISTINCT id) AS flights_number,
           CAST(row_number() OVER (
               PARTITION BY sequence ORDER BY flights_number DESC, airline_icao
           ) AS INTEGER) AS place,
           flights_number / sum(flights_number) OVER (PARTITION BY sequence) AS share
    FROM {{ clean_flights }} JOIN {{ calendar }} USING (date, hour)
    WHERE id IS NOT NULL AND airline_icao IS NOT NULL
    GROUP BY date, hour, sequence, airline_icao
)
SELECT now.date, now.hour, now.place, now.airline_icao, now.flights_number, now.share,
       earlier.place AS previous_place
FROM placed now
LEFT JOIN placed earlier
    ON earlier.airline_icao = now.airline_icao AND earlier.sequence = now.sequence - 1
WHERE now.place <= 10
