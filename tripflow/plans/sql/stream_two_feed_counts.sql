WITH
both_feeds AS (
    SELECT 'yellow' AS fleet, delivery_no, tpep_dropoff_datetime AS dropoff FROM yellow_trips
    UNION ALL
    SELECT 'green', delivery_no, lpep_dropoff_datetime FROM green_trips
),
clocks AS (
    SELECT
        delivery_no,
        max(max(dropoff) FILTER (fleet = 'yellow')) OVER (ORDER BY delivery_no) AS yellow_clock,
        max(max(dropoff) FILTER (fleet = 'green')) OVER (ORDER BY delivery_no) AS green_clock
    FROM both_feeds
    GROUP BY delivery_no
)
SELECT
    window_start,
    window_start + INTERVAL 1 HOUR AS window_end,
    count(*) FILTER (fleet = 'yellow') AS yellow_count,
    count(*) FILTER (fleet = 'green') AS green_count
FROM (SELECT *, time_bucket(INTERVAL 1 HOUR, dropoff) AS window_start FROM both_feeds)
WHERE delivery_no <= (
    SELECT min(delivery_no) FROM clocks
    WHERE yellow_clock >= window_start + INTERVAL 2 HOUR
        AND green_clock >= window_start + INTERVAL 2 HOUR
)
GROUP BY ALL
