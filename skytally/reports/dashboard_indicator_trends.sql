SELECT *, lag(label) OVER series AS previous_label, lag(value) OVER series AS previous_value
FROM {{ indicator_backfill }}
WINDOW series AS (PARTITION BY indicator, continent ORDER BY date, hour)
