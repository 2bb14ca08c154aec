WITH pickups AS (
    SELECT zone_id, trip_id, pickup_datetime
    FROM fleet_trips JOIN zone_points AS place ON place.x = pickup_x AND place.y = pickup_y
    WHERE zone_kind = 'terminal'
)
SELECT
    a.trip_id,
    a.zone_id,
    first(p.trip_id ORDER BY p.pickup_datetime, p.trip_id) AS next_trip_id,
    min(epoch_us(p.pickup_datetime) - epoch_us(a.dropoff)) // 1000000 AS wait_seconds
FROM arrivals AS a
LEFT JOIN pickups AS p
    ON p.zone_id = a.zone_id AND p.pickup_datetime > a.dropoff AND p.trip_id <> a.trip_id
WHERE a.zone_kind = 'terminal'
GROUP BY ALL
