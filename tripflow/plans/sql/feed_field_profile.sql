WITH
layouts(taxi_type, names) AS (
    VALUES
        ('yellow', [
            'taxi_type', 'vendor_id', 'pickup_datetime', 'dropoff_datetime', 'passenger_count',
            'trip_distance', 'pickup_longitude', 'pickup_latitude', 'rate_code_id',
            'store_and_fwd_flag', 'dropoff_longitude', 'dropoff_latitude', 'payment_type',
            'fare_amount', 'extra', 'mta_tax', 'tip_amount', 'tolls_amount',
            'improvement_surcharge', 'total_amount'
        ]),
        ('green', [
            'taxi_type', 'vendor_id', 'pickup_datetime', 'dropoff_datetime', 'store_and_fwd_flag',
            'rate_code_id', 'pickup_longitude', 'pickup_latitude', 'dropoff_longitude',
            'dropoff_latitude', 'passenger_count', 'trip_distance', 'fare_amount', 'extra',
            'mta_tax', 'tip_amount', 'tolls_amount', 'ehail_fee', 'improvement_surcharge',
            'total_amount', 'payment_type', 'trip_type'
        ])
),
cells AS (
    SELECT
        taxi_type,
        (i - 1)::INT AS field_position,
        names[i] AS field_name,
        texts[i] IS NULL AS is_missing,
        field_name IN ('taxi_type', 'vendor_id', 'store_and_fwd_flag') AS is_text,
        field_name LIKE '%datetime' AS is_time,
        CASE
            WHEN field_name IN ('passenger_count', 'rate_code_id', 'payment_type', 'trip_type')
                THEN ints[i]
            WHEN NOT is_text AND NOT is_time THEN doubles[i]
        END AS number,
        CASE
            WHEN is_text THEN NOT is_missing
            WHEN is_time THEN times[i] IS NOT NULL
            ELSE number IS NOT NULL
        END AS is_readable
    FROM line_fields
    JOIN (SELECT *, generate_subscripts(names, 1) AS i FROM layouts) ON fields[1] = taxi_type
)
SELECT
    taxi_type,
    field_position,
    field_name,
    count(*) FILTER (is_missing) AS missing_count,
    count(*) FILTER (NOT is_missing AND NOT is_readable) AS unreadable_count,
    count(*) FILTER (is_readable) AS readable_count,
    min(number) AS min_value,
    max(number) AS max_value
FROM cells
GROUP BY ALL
