SELECT * EXCLUDE (response_id, fetched_at), response_id, fetched_at,
       min(fetched_at) OVER (PARTITION BY id) AS first_fetched_at
FROM {{ details_rows }}
WHERE id NOT IN ('', 'N/A')
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, response_id DESC) = 1
