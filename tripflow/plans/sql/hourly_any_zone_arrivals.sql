SELECT
    zone_kind,
    hour_start AS window_start,
    count(DISTINCT trip_id) AS trip_count,
    count(*) AS hit_count,
    trip_count / any_value(total) AS trip_share
FROM arrivals
JOIN (SELECT hour_start, count(*) AS total FROM fleet_trips GROUP BY ALL) USING (hour_start)
WHERE zone_kind IS NOT NULL
GROUP BY zone_kind, hour_start
