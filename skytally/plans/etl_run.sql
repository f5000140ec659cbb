WITH flight AS (
    SELECT CAST(COLUMNS(* EXCLUDE (date, hour)) AS VARCHAR), date, hour FROM {{ extract_job }}
)
SELECT * FROM {{ transform_job }}
