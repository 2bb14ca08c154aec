SELECT
    e.event_id,
    count(*) FILTER (dropoff >= starts_at) AS arrival_count,
    count(*) FILTER (dropoff < starts_at) AS early_count,
    min(dropoff) FILTER (dropoff >= starts_at) AS first_arrival
FROM distinct_events AS e
LEFT JOIN event_dropoffs AS d
    ON d.event_id = e.event_id
    AND starts_at < ends_at
    AND dropoff >= starts_at - INTERVAL 1 HOUR
    AND dropoff < ends_at
GROUP BY e.event_id
