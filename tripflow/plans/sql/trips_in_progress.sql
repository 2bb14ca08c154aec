SELECT
    to_timestamp(minute_no * 60) AS minute_start,
    count(*) FILTER (taxi_type = 'yellow') AS yellow_count,
    count(*) FILTER (taxi_type = 'green') AS green_count
FROM (
    SELECT *, floor(epoch(dropoff) / 60) - unnest(range(seconds // 60 + 2)) AS minute_no
    FROM fleet_trips
    WHERE seconds BETWEEN 1 AND 86400
)
WHERE pickup_datetime <= minute_start AND minute_start < dropoff
GROUP BY ALL
