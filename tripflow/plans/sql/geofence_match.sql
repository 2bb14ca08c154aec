SELECT trip_id, zone_id, dropoff_datetime, zone_kind
FROM fleet_trips JOIN zone_points USING (x, y)
