SELECT airport_a, airport_b, count(*) AS airlines,
       first(airline_icao ORDER BY share DESC, airline_icao) AS leader_icao,
       max(share) AS leader_share, sum(share * share) AS concentration
FROM (
    SELECT airport_a, airport_b, airline_icao,
           count(DISTINCT id) / sum(count(DISTINCT id)) OVER (PARTITION BY airport_a, airport_b)
               AS share
    FROM {{ legs }}
    WHERE airline_icao IS NOT NULL
    GROUP BY airport_a, airport_b, airline_icao
)
GROUP BY ALL
