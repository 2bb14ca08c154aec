SELECT
    texts[1] AS taxi_type,
    texts[2] AS vendor_id,
    times[3] AS pickup_datetime,
    times[4] AS dropoff_datetime
FROM line_fields
WHERE line_text <> ''
