SELECT
    hour_start AS window_start,
    hour_start + INTERVAL 1 HOUR AS window_end,
    count(DISTINCT line_text) AS event_count
FROM hourly_stream_lines
WHERE delivery_no <= closed_in
GROUP BY ALL
