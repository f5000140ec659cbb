SELECT date + to_hours(hour - hour % 2 - back) AS window_start,
       date + to_hours(hour - hour % 2 - back + 6) AS window_end,
       airline_icao, count(DISTINCT id) AS flights_number
FROM (SELECT *, unnest([0, 2, 4]) AS back FROM {{ feed_rows }})
JOIN {{ newest_answers }} USING (id)
WHERE id NOT IN ('', 'N/A') AND airline_icao NOT IN ('', 'N/A')
GROUP BY ALL
