SELECT
    deliveries.delivery_no,
    row_number() OVER (PARTITION BY deliveries.delivery_no ORDER BY hour_start) AS row_position,
    hour_start AS window_start,
    hour_start + INTERVAL 1 HOUR AS window_end,
    count(*) AS event_count
FROM (SELECT DISTINCT delivery_no FROM trip_lines) AS deliveries
JOIN feed_trips ON feed_trips.delivery_no <= deliveries.delivery_no
WHERE at_goldman OR at_citigroup
GROUP BY deliveries.delivery_no, hour_start
QUALIFY row_position <= 100
