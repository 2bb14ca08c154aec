WITH
areas AS (
    SELECT fence_id AS zone_id, abs(sum((x1 - x0) * (y2 - y0) - (x2 - x0) * (y1 - y0))) AS area
    FROM (
        SELECT *, min(x1) OVER own AS x0, min(y1) OVER own AS y0
        FROM fence_edges
        WHERE source = 'zone'
        WINDOW own AS (PARTITION BY fence_id)
    )
    GROUP BY ALL
),
hits AS (
    SELECT *, area <= 1.001 * min(area) OVER (PARTITION BY x, y) AS is_smallest
    FROM zone_points JOIN areas USING (zone_id)
)
SELECT
    trip_id,
    count(zone_id)::INT AS zone_count,
    coalesce(string_agg(zone_id, ',' ORDER BY zone_id), '') AS zone_ids,
    min(zone_id) FILTER (is_smallest) AS smallest_zone_id
FROM fleet_trips LEFT JOIN hits USING (x, y)
GROUP BY trip_id
