WITH every_answer AS (
    SELECT * REPLACE (make_timestamp(epoch_us(fetched_at)) AS fetched_at), false AS from_json
    FROM flight_details
    UNION ALL BY NAME
    SELECT * EXCLUDE (line_id, landed_at, status, trail), line_id AS response_id,
           make_timestamp(epoch_us(landed_at)) AS fetched_at, true AS from_json
    FROM {{ parsed_answers }}
),
latest_answers AS (
    FROM every_answer
    WHERE id NOT IN ('', 'N/A')
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY fetched_at DESC, from_json DESC, response_id DESC
    ) = 1
),
latest_airports AS {{ airport_upsert }}
SELECT * FROM (
    WITH flight_details AS (FROM latest_answers), airports AS (FROM latest_airports)
    FROM {{ extract_job }}
)
