SELECT * EXCLUDE (landed_at, trail), CAST(len(trail) AS INTEGER) AS trail_points
FROM {{ parsed_answers }}
