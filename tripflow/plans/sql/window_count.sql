SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS event_count
FROM (SELECT time_bucket(INTERVAL 1 HOUR, dropoff_datetime) AS window_start FROM taxi_trips)
WHERE window_start IS NOT NULL
GROUP BY ALL
