SELECT
    taxi_type, vendor_id, pickup_datetime, dropoff_datetime, passenger_count, trip_distance,
    pickup_longitude, pickup_latitude, rate_code_id, store_and_fwd_flag, dropoff_longitude,
    dropoff_latitude, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
    ehail_fee, improvement_surcharge, total_amount, trip_type, delivery_no
FROM (
    SELECT *, tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime
    FROM yellow_trips
    WHERE taxi_type = 'yellow'
    UNION ALL BY NAME
    SELECT *, lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime
    FROM green_trips
    WHERE taxi_type = 'green'
)
