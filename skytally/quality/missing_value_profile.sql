SELECT date, column_name, count(*) AS row_count,
       count(*) FILTER (cell IS NULL) AS null_count,
       count(*) FILTER (cell = 'N/A') AS na_count,
       count(*) FILTER (cell = '') AS empty_count,
       count(DISTINCT cell) FILTER (cell NOT IN ('', 'N/A')) AS distinct_count,
       CAST(max(length(cell)) FILTER (cell NOT IN ('', 'N/A')) AS INTEGER) AS max_length
FROM flight UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (date, hour))))
GROUP BY ALL
