WITH
office_arrivals AS (SELECT * FROM feed_trips WHERE at_goldman OR at_citigroup),
clocks AS (SELECT delivery_no, max(dropoff) AS clock FROM office_arrivals GROUP BY ALL)
SELECT
    hour_start AS window_start,
    hour_start + INTERVAL 1 HOUR AS window_end,
    count(*) AS event_count
FROM office_arrivals
WHERE delivery_no <= (
    SELECT min(delivery_no) FROM clocks WHERE clock >= hour_start + INTERVAL 2 HOUR
)
GROUP BY ALL
