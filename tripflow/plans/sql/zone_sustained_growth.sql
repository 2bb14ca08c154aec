WITH RECURSIVE
steps AS MATERIALIZED (
    SELECT now.*, now.arrival_count - 1.25::DOUBLE * earlier.arrival_count - 1 AS excess
    FROM dense_hourly_arrivals AS now
    JOIN dense_hourly_arrivals AS earlier
        ON earlier.zone_id = now.zone_id AND earlier.hour_no + 168 = now.hour_no
),
scores AS (
    SELECT
        zone_id,
        hour_no,
        window_start,
        window_start AS growth_start,
        greatest(excess, 0) AS score
    FROM steps
    WHERE hour_no = 168
    UNION ALL
    SELECT
        steps.zone_id,
        steps.hour_no,
        steps.window_start,
        if(score = 0 OR score >= 10, steps.window_start, growth_start),
        greatest(if(score >= 10, 0, score) + excess, 0)
    FROM scores JOIN steps ON steps.zone_id = scores.zone_id AND steps.hour_no = scores.hour_no + 1
)
SELECT zone_id, window_start, growth_start, score FROM scores WHERE score >= 10
