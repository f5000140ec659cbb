SELECT iata, airport_name, departures, arrivals, departures - arrivals AS imbalance,
       CAST(row_number() OVER (ORDER BY abs(departures - arrivals) DESC, iata) AS INTEGER) AS place
FROM (
    SELECT iata,
           count(DISTINCT id) FILTER (iata = origin_airport_iata) AS departures,
           count(DISTINCT id) FILTER (iata = destination_airport_iata) AS arrivals
    FROM (
        SELECT *, unnest([origin_airport_iata, destination_airport_iata]) AS iata
        FROM {{ clean_flights }}
    )
    WHERE id IS NOT NULL AND iata IS NOT NULL
    GROUP BY ALL
)
LEFT JOIN airports USING (iata)
