SELECT date, hour,
       CASE latitude WHEN 90 THEN 85 ELSE CAST(floor(latitude / 5) * 5 AS INTEGER) END AS south,
       CASE longitude WHEN 180 THEN -180 ELSE CAST(floor(longitude / 5) * 5 AS INTEGER) END AS west,
       count(DISTINCT id) AS flights_number
FROM {{ feed_rows }}
WHERE id NOT IN ('', 'N/A') AND altitude > 0 AND {{ is_on_earth }}
GROUP BY ALL
