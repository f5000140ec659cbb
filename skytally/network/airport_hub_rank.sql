WITH RECURSIVE
edges AS (
    SELECT origin_airport_iata AS source, destination_airport_iata AS target,
           count(DISTINCT id) / sum(count(DISTINCT id)) OVER (PARTITION BY origin_airport_iata)
               AS share
    FROM {{ legs }}
    GROUP BY origin_airport_iata, destination_airport_iata
),
nodes AS (
    SELECT iata, count(*) OVER () AS n, iata NOT IN (SELECT source FROM edges) AS dead_end
    FROM (SELECT source AS iata FROM edges UNION SELECT target FROM edges)
),
shares AS (
    SELECT source, target, share, n FROM edges JOIN nodes ON iata = target
    UNION ALL
    SELECT a.iata, b.iata, CASE WHEN a.dead_end THEN 1 / a.n ELSE 0 END, a.n
    FROM nodes a JOIN nodes b ON a.dead_end OR a.iata = b.iata
),
scores AS (
    SELECT 0 AS iteration, iata, 1 / n AS score FROM nodes
    UNION ALL
    SELECT iteration + 1, target, 0.15 / n + 0.85 * sum(score * share)
    FROM scores JOIN shares ON source = iata
    WHERE iteration < 20
    GROUP BY iteration, target, n
)
SELECT iata, score AS hub_score FROM scores WHERE iteration = 20
