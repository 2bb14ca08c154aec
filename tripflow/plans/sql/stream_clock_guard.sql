WITH
accepted AS (
    SELECT delivery_no, dropoff_datetime, time_bucket(INTERVAL 1 HOUR, dropoff_datetime) AS window_start
    FROM unchecked_trips
    WHERE dropoff_datetime <= received_at + INTERVAL 1 HOUR
),
clocks AS (SELECT delivery_no, max(dropoff_datetime) AS clock FROM accepted GROUP BY ALL)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS event_count, emitted_in
FROM accepted, (
    SELECT min(clocks.delivery_no) AS emitted_in
    FROM clocks
    WHERE clock >= window_start + INTERVAL 2 HOUR
)
WHERE delivery_no <= emitted_in
GROUP BY ALL
