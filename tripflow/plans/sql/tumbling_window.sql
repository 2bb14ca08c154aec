SELECT
    trip_id,
    dropoff_datetime,
    ten_start AS window_start,
    ten_start + INTERVAL 10 MINUTE AS window_end
FROM fleet_trips
WHERE dropoff IS NOT NULL
