WITH records AS (
    SELECT zone_id, ten_start AS window_start, count(*) AS n
    FROM (SELECT DISTINCT * EXCLUDE (trip_id, delivery_no, received_at) FROM arrivals)
    GROUP BY ALL
)
SELECT
    pair.zone_id,
    pair.window_start,
    if(current_count >= greatest(10, 2 * previous_count), 'invented', 'hidden') AS effect,
    previous_count,
    current_count,
    coalesce(earlier.n, 0) AS previous_records,
    now.n AS current_records
FROM window_pairs AS pair
JOIN records AS now USING (zone_id, window_start)
LEFT JOIN records AS earlier
    ON earlier.zone_id = pair.zone_id
    AND earlier.window_start + INTERVAL 10 MINUTE = pair.window_start
WHERE (effect = 'hidden') = (current_records >= greatest(10, 2 * previous_records))
