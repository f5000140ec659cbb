WITH unanswered AS (
    SELECT DISTINCT * FROM flight_feed ANTI JOIN flight_details USING (id) WHERE id IS NOT NULL
),
retried AS (
    WITH flight_feed AS (FROM unanswered),
         flight_details AS (
             SELECT *, line_id AS response_id, landed_at AS fetched_at FROM {{ parsed_answers }}
         )
    SELECT *, verdict = 'accepted' AS recovered FROM {{ enriched_listings }}
)
SELECT feed_seq, id,
       CASE WHEN recovered THEN 'recovered' ELSE verdict END AS outcome,
       CASE WHEN recovered THEN airline_icao END AS airline_icao,
       CASE WHEN recovered THEN origin_airport_iata END AS origin_airport_iata,
       CASE WHEN recovered THEN destination_airport_iata END AS destination_airport_iata,
       CASE WHEN recovered THEN distance_origine_destination_airports_km END AS distance_km
FROM retried
