WITH RECURSIVE
links AS MATERIALIZED (
    SELECT
        [floor(pickup_x * 200)::BIGINT, floor(pickup_y * 200)::BIGINT] AS origin,
        [floor(x * 200)::BIGINT, floor(y * 200)::BIGINT] AS destination,
        list_sort(list(seconds))[(count(*) + 1) // 2] AS cost
    FROM fleet_trips
    WHERE has_pickup AND has_dropoff AND seconds BETWEEN 60 AND 10800
    GROUP BY ALL
),
-- A chain is the list of its seconds and its number of links.
best(cell, chain) USING KEY (cell) AS (
    SELECT [floor(-74.0141 * 200), floor(40.7146 * 200)]::BIGINT[], [0, 0]::BIGINT[]
    UNION ALL
    SELECT origin, min([best.chain[1] + cost, best.chain[2] + 1])
    FROM best
    JOIN links ON destination = best.cell
    LEFT JOIN recurring.best AS known ON known.cell = origin
    WHERE known.cell IS NULL OR [best.chain[1] + cost, best.chain[2] + 1] < known.chain
    GROUP BY origin
)
SELECT cell[1] AS cell_x, cell[2] AS cell_y, chain[1] AS travel_seconds, chain[2]::INT AS link_count
FROM best
