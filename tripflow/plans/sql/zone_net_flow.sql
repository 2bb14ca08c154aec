WITH visits AS (
    SELECT true AS is_arrival, dropoff AS visited_at, x, y FROM fleet_trips
    UNION ALL
    SELECT false, pickup_datetime, pickup_x, pickup_y FROM fleet_trips
)
SELECT
    *,
    (
        sum(arrival_count - departure_count)
        OVER (PARTITION BY zone_id, floor(epoch(window_start) / 86400) ORDER BY window_start)
    )::BIGINT AS running_net
FROM (
    SELECT
        zone_id,
        time_bucket(INTERVAL 1 HOUR, visited_at) AS window_start,
        count(*) FILTER (is_arrival) AS arrival_count,
        count(*) FILTER (NOT is_arrival) AS departure_count
    FROM visits JOIN zone_points USING (x, y)
    WHERE visited_at IS NOT NULL AND zone_kind IN ('building', 'venue', 'terminal')
    GROUP BY ALL
)
