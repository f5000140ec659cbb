SELECT *, count(*) AS copies FROM {{ clean_flights }} GROUP BY ALL
