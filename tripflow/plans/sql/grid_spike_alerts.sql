WITH
fenced AS (
    SELECT DISTINCT x, y, true AS is_fenced
    FROM zone_points
    WHERE zone_kind IN ('building', 'venue', 'terminal')
),
counts AS (
    SELECT
        floor(x * 500)::BIGINT AS cell_x,
        floor(y * 500)::BIGINT AS cell_y,
        ten_start AS window_start,
        count(*) AS current_count,
        count(*) - count(is_fenced) AS unfenced_count
    FROM fleet_trips LEFT JOIN fenced USING (x, y)
    WHERE has_dropoff AND dropoff IS NOT NULL
    GROUP BY ALL
)
SELECT cell_x, cell_y, window_start, coalesce(n, 0) AS previous_count, current_count, unfenced_count
FROM counts
LEFT JOIN (
    SELECT cell_x, cell_y, window_start + INTERVAL 10 MINUTE AS window_start, current_count AS n
    FROM counts
) USING (cell_x, cell_y, window_start)
WHERE current_count >= 10 AND current_count >= 2 * previous_count
