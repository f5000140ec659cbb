WITH leaders AS (
    SELECT continent, sequence, date + to_hours(hour) AS taken, airline_icao,
           count(DISTINCT id) AS flights
    FROM {{ regional_filter }} JOIN {{ calendar }} USING (date, hour)
    WHERE id IS NOT NULL AND airline_icao IS NOT NULL
    GROUP BY continent, sequence, taken, airline_icao
    QUALIFY row_number() OVER (
        PARTITION BY continent, sequence ORDER BY flights DESC, airline_icao
    ) = 1
),
marked AS (
    SELECT *,
           (lag(airline_icao) OVER w = airline_icao AND lag(sequence) OVER w = sequence - 1)
               IS NOT TRUE AS starts
    FROM leaders
    WINDOW w AS (PARTITION BY continent ORDER BY sequence)
)
SELECT continent, min(taken) AS first_snapshot, max(taken) AS last_snapshot, airline_icao,
       count(*) AS snapshots, max(flights) AS peak_flights
FROM (
    SELECT *, count_if(starts) OVER (PARTITION BY continent ORDER BY sequence) AS streak FROM marked
)
GROUP BY continent, airline_icao, streak
