-- The distance between the rows named a and b in the enclosing query.
SELECT 2 * 6371 * asin(sqrt(CASE WHEN h > 1 THEN 1 ELSE h END))
FROM (
    SELECT sin(radians(b.latitude - a.latitude) / 2) ** 2
        + cos(radians(a.latitude)) * cos(radians(b.latitude))
        * sin(radians(b.longitude - a.longitude) / 2) ** 2 AS h
)
