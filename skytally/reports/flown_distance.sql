WITH newest AS (
    SELECT id, trail FROM {{ parsed_answers }}
    WHERE id NOT IN ('', 'N/A')
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, line_id DESC) = 1
),
numbers AS (
    SELECT id,
           TRY_CAST(point ->> 'ts' AS DOUBLE) AS ts,
           TRY_CAST(point ->> 'lat' AS DOUBLE) AS latitude,
           TRY_CAST(point ->> 'lon' AS DOUBLE) AS longitude
    FROM (SELECT id, unnest(trail) AS point FROM newest)
    WHERE list_has_all(['BIGINT', 'UBIGINT', 'DOUBLE'], json_type(point, ['ts', 'lat', 'lon']))
),
path AS (
    SELECT *, count(*) OVER (PARTITION BY id) AS points,
           row_number() OVER (PARTITION BY id ORDER BY ts, latitude, longitude) AS step
    FROM numbers
    WHERE ts IS NOT NULL AND {{ is_on_earth }}
)
SELECT id, points, flown_km, direct_km
FROM (
    SELECT a.id, sum({{ great_circle_km }}) AS flown_km
    FROM path a JOIN path b ON a.id = b.id AND b.step = a.step + 1
    GROUP BY a.id
)
JOIN (
    SELECT a.id, CAST(a.points AS INTEGER) AS points, {{ great_circle_km }} AS direct_km
    FROM path a JOIN path b ON a.id = b.id AND a.step = 1 AND b.step = b.points
) USING (id)
