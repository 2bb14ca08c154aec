SELECT
    now.zone_id,
    now.window_start,
    now.arrival_count,
    median(coalesce(earlier.arrival_count, 0))::BIGINT AS usual_count,
    max(coalesce(earlier.arrival_count, 0)) AS highest_count
FROM (SELECT *, unnest(range(1, 8)) AS days_back FROM hourly_arrivals) AS now
LEFT JOIN hourly_arrivals AS earlier
    ON earlier.zone_id = now.zone_id
    AND earlier.window_start = now.window_start - to_hours(24 * days_back)
WHERE now.window_start >= TIMESTAMPTZ '2021-11-08 00:00:00+00' AND now.arrival_count >= 10
GROUP BY ALL
HAVING now.arrival_count >= 2 * usual_count
