WITH RECURSIVE
dense AS (
    SELECT [floor(x * 1000)::BIGINT, floor(y * 1000)::BIGINT] AS cell, count(*) AS n
    FROM fleet_trips
    WHERE has_dropoff
    GROUP BY cell
    QUALIFY n >= 3 AND n * 10000 >= sum(n) OVER ()
),
contacts AS MATERIALIZED (
    SELECT a.cell, b.cell AS other
    FROM dense AS a
    JOIN dense AS b ON abs(a.cell[1] - b.cell[1]) <= 1 AND abs(a.cell[2] - b.cell[2]) <= 1
),
reached AS (
    SELECT cell AS origin, cell FROM dense
    UNION
    SELECT origin, other FROM reached JOIN contacts USING (cell) WHERE other > origin
)
SELECT
    cell[1] AS cell_x,
    cell[2] AS cell_y,
    n AS dropoff_count,
    name[1] AS cluster_x,
    name[2] AS cluster_y,
    count(*) OVER (PARTITION BY name) AS cluster_cells,
    (sum(n) OVER (PARTITION BY name))::BIGINT AS cluster_dropoffs
FROM dense JOIN (SELECT cell, min(origin) AS name FROM reached GROUP BY cell) USING (cell)
