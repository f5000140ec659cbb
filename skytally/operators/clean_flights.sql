SELECT * REPLACE (
    CASE WHEN regexp_full_match(distance_origine_destination_airports_km, '[0-9]+(\.[0-9]+)?')
         THEN TRY_CAST(distance_origine_destination_airports_km AS DOUBLE)
    END AS distance_origine_destination_airports_km
)
FROM {{ sentinel_to_null }}
