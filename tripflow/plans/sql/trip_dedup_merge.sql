SELECT
    first(trip_id ORDER BY delivery_no, received_at, trip_id) AS trip_id,
    min(delivery_no) AS first_delivery_no,
    count(*) AS copy_count,
    max(received_at) AS last_received_at
FROM taxi_trips
GROUP BY
    taxi_type, vendor_id, pickup_datetime, dropoff_datetime, passenger_count, trip_distance,
    pickup_longitude, pickup_latitude, rate_code_id, store_and_fwd_flag, dropoff_longitude,
    dropoff_latitude, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
    ehail_fee, improvement_surcharge, total_amount, trip_type
