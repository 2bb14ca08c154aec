WITH
counts AS (
    SELECT
        floor(x * 100) AS cell_x,
        floor(y * 100) AS cell_y,
        hour_start AS window_start,
        count(*) AS n
    FROM fleet_trips
    WHERE has_dropoff
    GROUP BY ALL
),
study AS (
    SELECT grid.*, coalesce(n, 0) AS n
    FROM (
        SELECT *
        FROM range(-7406, -7374) AS xs(cell_x), range(4060, 4088) AS ys(cell_y), fortnight_hours
    ) AS grid
    LEFT JOIN counts USING (cell_x, cell_y, window_start)
),
neighbourhoods AS (
    SELECT
        cell_x + dx AS cell_x,
        cell_y + dy AS cell_y,
        hour_no + dt AS hour_no,
        sum(n)::BIGINT AS total,
        count(*) AS w
    FROM study, range(-1, 2) AS a(dx), range(-1, 2) AS b(dy), range(-1, 2) AS c(dt)
    GROUP BY ALL
),
scores AS (
    SELECT
        cell_x,
        cell_y,
        window_start,
        total AS neighbourhood_count,
        (total - m * w) / (s * sqrt((size * w - w * w) / (size - 1))) AS score
    FROM study JOIN neighbourhoods USING (cell_x, cell_y, hour_no),
        (SELECT avg(n) AS m, stddev_pop(n) AS s, count(*) AS size FROM study)
    WHERE s > 0
)
SELECT
    (row_number() OVER (ORDER BY score DESC, window_start, cell_x, cell_y))::INT AS hotspot_rank,
    *
FROM scores
QUALIFY hotspot_rank <= 50
