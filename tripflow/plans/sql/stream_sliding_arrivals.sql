SELECT
    zone_id,
    window_start,
    window_start + INTERVAL 1 HOUR AS window_end,
    count(*) AS arrival_count
FROM (SELECT *, ten_start - to_minutes(10 * unnest(range(6))) AS window_start FROM arrivals)
WHERE zone_kind IN ('venue', 'terminal')
    AND delivery_no <= (
        SELECT min(delivery_no) FROM trip_clocks WHERE clock >= window_start + INTERVAL 2 HOUR
    )
GROUP BY ALL
