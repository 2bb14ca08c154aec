SELECT
    origin.district_id AS pickup_zone_id,
    destination.district_id AS dropoff_zone_id,
    count(*) AS trip_count,
    median(seconds) FILTER (seconds > 0) AS median_seconds
FROM fleet_trips AS trip
JOIN district_points AS origin ON origin.x = pickup_x AND origin.y = pickup_y
JOIN district_points AS destination ON destination.x = trip.x AND destination.y = trip.y
GROUP BY ALL
