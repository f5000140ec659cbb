SELECT origin_airport_iata, destination_airport_iata, count(*) AS rows_estimate
FROM {{ clean_flights }}
WHERE origin_airport_iata IS NOT NULL AND destination_airport_iata IS NOT NULL
GROUP BY origin_airport_iata, destination_airport_iata
QUALIFY rows_estimate * 1000 >= sum(rows_estimate) OVER ()
