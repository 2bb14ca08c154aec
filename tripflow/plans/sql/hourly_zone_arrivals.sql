SELECT
    hour_start AS window_start,
    hour_start + INTERVAL 1 HOUR AS window_end,
    count(*) AS event_count,
    row_number() OVER (ORDER BY hour_start) AS row_position
FROM feed_trips
WHERE at_goldman OR at_citigroup
GROUP BY hour_start
