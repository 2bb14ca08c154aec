SELECT
    vendor_id,
    count(*) AS trip_count,
    count(*) FILTER (no_time) AS no_time_count,
    count(*) FILTER (bad_duration) AS bad_duration_count,
    count(*) FILTER (bad_clock) AS bad_clock_count,
    count(*) FILTER (bad_point) AS bad_point_count,
    count(*) FILTER (NOT (no_time OR bad_duration OR bad_clock OR bad_point)) AS clean_count
FROM (
    SELECT
        vendor_id,
        floor((epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 1e6) AS seconds,
        seconds IS NULL AS no_time,
        (seconds <= 0 OR seconds > 21600) IS TRUE AS bad_duration,
        (
            dropoff_datetime > received_at OR dropoff_datetime < received_at - INTERVAL 720 HOUR
        ) IS TRUE AS bad_clock,
        (
            isfinite(pickup_longitude + pickup_latitude + dropoff_longitude + dropoff_latitude)
            AND abs(pickup_longitude) <= 180 AND abs(pickup_latitude) <= 90
            AND abs(dropoff_longitude) <= 180 AND abs(dropoff_latitude) <= 90
            AND (pickup_longitude <> 0 OR pickup_latitude <> 0)
            AND (dropoff_longitude <> 0 OR dropoff_latitude <> 0)
        ) IS NOT TRUE AS bad_point
    FROM taxi_trips
)
GROUP BY vendor_id
