WITH
settings AS (
    SELECT *
    FROM unnest([10, 60]) AS w(window_minutes), unnest([0, 10, 60, 240, 1440]) AS d(delay_minutes)
),
clocks AS (SELECT delivery_no, max(dropoff_datetime) AS clock FROM taxi_trips GROUP BY ALL),
fates AS (
    SELECT
        settings.*,
        delivery_no,
        time_bucket(to_minutes(window_minutes), dropoff_datetime)
            + to_minutes(window_minutes + delay_minutes) AS closing_time
    FROM taxi_trips, settings
    WHERE dropoff_datetime IS NOT NULL
)
SELECT
    window_minutes,
    delay_minutes,
    count(delivery_no) FILTER (delivery_no > closed_in) AS dropped_count,
    count(delivery_no) FILTER (delivery_no <= closed_in) AS emitted_count,
    count(delivery_no) FILTER (closed_in IS NULL) AS held_count
FROM settings
LEFT JOIN (
    SELECT *, (SELECT min(delivery_no) FROM clocks WHERE clock >= closing_time) AS closed_in
    FROM fates
) USING (window_minutes, delay_minutes)
GROUP BY ALL
