SELECT
    floor(pickup_x * 100)::BIGINT AS from_x,
    floor(pickup_y * 100)::BIGINT AS from_y,
    floor(x * 100)::BIGINT AS to_x,
    floor(y * 100)::BIGINT AS to_y,
    count(*) AS trip_estimate
FROM fleet_trips
WHERE has_pickup AND has_dropoff
GROUP BY from_x, from_y, to_x, to_y
QUALIFY trip_estimate * 500 >= sum(trip_estimate) OVER ()
