SELECT
    zone_id,
    hour_start,
    sum(n)::BIGINT AS arrival_count,
    max(n) AS peak_count,
    first(ten_start ORDER BY n DESC, ten_start) AS peak_start
FROM closed_counts
WHERE hour_start + INTERVAL 5 HOUR <= (SELECT max(clock) FROM trip_clocks)
GROUP BY ALL
