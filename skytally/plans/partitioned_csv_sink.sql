SELECT format('date={}/hour={:02d}', date, hour) AS folder, count(*) AS row_count
FROM flight
GROUP BY ALL
