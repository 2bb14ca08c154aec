SELECT
    hour_start AS window_start,
    hour_start + INTERVAL 1 HOUR AS window_end,
    count(*) AS event_count,
    closed_in AS emitted_in
FROM hourly_stream_lines
WHERE delivery_no <= closed_in
GROUP BY ALL
