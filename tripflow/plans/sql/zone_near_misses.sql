WITH
points AS (SELECT x, y, count(*) AS n FROM fleet_trips WHERE has_dropoff GROUP BY ALL),
building_edges AS (
    SELECT zone_id, x1, y1, x2, y2
    FROM fence_edges JOIN zones ON source = 'zone' AND fence_id = zone_id
    WHERE zone_kind = 'building'
),
near_points AS (
    SELECT DISTINCT zone_id, x, y, n
    FROM (
        SELECT
            *,
            (x2 - x1) * 84000 AS dx, (y2 - y1) * 111000 AS dy,
            (x - x1) * 84000 AS px, (y - y1) * 111000 AS py,
            if(dx = 0 AND dy = 0, 0, (px * dx + py * dy) / (dx * dx + dy * dy)) AS foot,
            least(greatest(foot, 0), 1) AS t
        FROM points
        JOIN building_edges ON y >= least(y1, y2) - 0.001 AND y <= greatest(y1, y2) + 0.001
    )
    ANTI JOIN zone_points USING (zone_id, x, y)
    WHERE sqrt((px - t * dx) ^ 2 + (py - t * dy) ^ 2) <= 25
)
SELECT
    zone_id,
    (
        SELECT coalesce(sum(n), 0)::BIGINT FROM points JOIN zone_points USING (x, y)
        WHERE zone_id = buildings.zone_id
    ) AS inside_count,
    (
        SELECT coalesce(sum(n), 0)::BIGINT FROM near_points WHERE zone_id = buildings.zone_id
    ) AS near_count
FROM (SELECT DISTINCT zone_id FROM building_edges) AS buildings
