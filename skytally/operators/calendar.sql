SELECT date, hour, row_number() OVER (ORDER BY date, hour) AS sequence
FROM (SELECT DISTINCT date, hour FROM flight)
