WITH
fenced AS (
    SELECT source, fence_id, x, y
    FROM (
        SELECT DISTINCT x, y FROM timed_lines
        WHERE abs(x) <= 180 AND abs(y) <= 90 AND (x <> 0 OR y <> 0)
    )
    JOIN fence_edges ON least(y1, y2) < y AND y <= greatest(y1, y2)
    WHERE x <= least(greatest(x1, x2), (y - y1) * (x2 - x1) / (y2 - y1) + x1)
    GROUP BY ALL
    HAVING count(*) % 2 = 1
)
SELECT source, fence_id, hour_start AS window_start, count(*) AS arrival_count
FROM timed_lines
JOIN fenced USING (x, y)
LEFT JOIN distinct_events ON event_id = fence_id
WHERE source = 'zone' OR (starts_at <= dropoff AND dropoff < ends_at)
GROUP BY ALL
