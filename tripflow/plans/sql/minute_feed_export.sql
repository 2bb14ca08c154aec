WITH
trips AS (
    SELECT *, tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime
    FROM yellow_trips
    WHERE taxi_type = 'yellow'
    UNION ALL BY NAME
    SELECT *, lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime
    FROM green_trips
    WHERE taxi_type = 'green'
),
written AS (
    SELECT
        taxi_type,
        nullif(regexp_extract(COLUMNS('^(vendor_id|store_and_fwd_flag)$'), '^[^,\r\n]*$'), '') AS "\0",
        date_trunc('second', COLUMNS('^(pickup|dropoff)_datetime$')) AS "\0",
        try_cast(
            regexp_extract(
                COLUMNS('^(passenger_count|rate_code_id|payment_type|trip_type)$')::VARCHAR,
                '^-?[0-9]{1,9}$'
            ) AS INT
        ) AS "\0",
        list_filter(
            [COLUMNS('^(.*itude|.*_amount|trip_distance|extra|mta_tax|ehail_fee|.*_surcharge)$')],
            lambda number: isfinite(number)
        )[1] AS "\0"
    FROM trips
    WHERE trips.dropoff_datetime IS NOT NULL
)
SELECT
    strftime(dropoff_datetime, 'feed-%Y-%m-%d-%H%M.csv') AS file_name,
    if(taxi_type = 'yellow', 20, 22) AS field_count,
    taxi_type, vendor_id, pickup_datetime, dropoff_datetime, passenger_count, trip_distance,
    pickup_longitude, pickup_latitude, rate_code_id, store_and_fwd_flag, dropoff_longitude,
    dropoff_latitude, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
    ehail_fee, improvement_surcharge, total_amount, trip_type
FROM written
