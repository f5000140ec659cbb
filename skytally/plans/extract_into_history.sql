SELECT date, hour, count(*) AS row_count, count(DISTINCT nullif(id, 'N/A')) AS flights_number
FROM (
    SELECT id, date, hour
    FROM {{ snapshot_csv_round_trip }} ANTI JOIN {{ feed_rows }} USING (date, hour)
    UNION ALL
    SELECT id, date, hour FROM {{ extract_job }}
)
GROUP BY ALL
