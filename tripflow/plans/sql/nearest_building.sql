WITH
centres AS (
    SELECT zone_id, (min(x1) + max(x1)) / 2 AS centre_x, (min(y1) + max(y1)) / 2 AS centre_y
    FROM fence_edges JOIN zones ON source = 'zone' AND fence_id = zone_id
    WHERE zone_kind = 'building'
    GROUP BY zone_id
),
distances AS NOT MATERIALIZED (
    SELECT
        trip_id,
        zone_id,
        sqrt(((x - centre_x) * 84000) ^ 2 + ((y - centre_y) * 111000) ^ 2) AS metres
    FROM fleet_trips LEFT JOIN centres ON true
    WHERE has_dropoff
)
SELECT trip_id, min(zone_id) AS zone_id, floor(least_metres + 0.5)::BIGINT AS distance_m
FROM distances
JOIN (SELECT trip_id, min(metres) AS least_metres FROM distances GROUP BY ALL) USING (trip_id)
WHERE metres IS NULL OR metres <= least_metres + 0.001
GROUP BY ALL
