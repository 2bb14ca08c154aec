SELECT zone_id, count(trip_id) AS dropoff_estimate
FROM zones
LEFT JOIN (SELECT zone_id, trip_id FROM fleet_trips JOIN zone_points USING (x, y)) USING (zone_id)
GROUP BY zone_id
