-- Of the offsets in force a day before and a day after, the earlier one applies unless only the
-- later one gives the wall-clock time back.
WITH
readings AS (
    SELECT
        make_timestamp(epoch_us(dropoff)) AS wall_clock,
        timezone('America/New_York', wall_clock - INTERVAL 24 HOUR) + INTERVAL 24 HOUR AS early,
        timezone('America/New_York', wall_clock + INTERVAL 24 HOUR) - INTERVAL 24 HOUR AS late,
        timezone('America/New_York', early) <> wall_clock
            AND timezone('America/New_York', late) = wall_clock AS is_late
    FROM timed_lines
),
hours AS (
    SELECT time_bucket(INTERVAL 1 HOUR, if(is_late, late, early)) AS window_start, count(*) AS n
    FROM readings
    GROUP BY ALL
)
SELECT
    window_start,
    window_start + INTERVAL 1 HOUR AS window_end,
    strftime(local_time, '%Y-%m-%dT%H:%M:%S.000')
        || printf('-%02d:%02d', minutes_behind // 60, minutes_behind % 60) AS local_start,
    n AS event_count
FROM (
    SELECT
        *,
        timezone('America/New_York', window_start) AS local_time,
        (epoch_us(window_start) - epoch_us(local_time)) // 60000000 AS minutes_behind
    FROM hours
)
