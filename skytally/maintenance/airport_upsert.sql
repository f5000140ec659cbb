WITH newest AS (
    SELECT iata, airport_name, latitude, longitude, timezone_name
    FROM {{ usable_lookups }}
    QUALIFY row_number() OVER (PARTITION BY iata ORDER BY fetched_at DESC, lookup_id DESC) = 1
)
SELECT *, 'inserted' AS outcome FROM newest ANTI JOIN airports USING (iata)
UNION ALL
SELECT *, 'updated' FROM (FROM newest EXCEPT FROM airports) SEMI JOIN airports USING (iata)
UNION ALL
SELECT *, 'unchanged' FROM airports ANTI JOIN (FROM newest EXCEPT FROM airports) USING (iata)
