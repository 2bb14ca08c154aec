SELECT
    zone_id,
    window_start,
    (row_number() OVER busiest_first)::INT AS origin_rank,
    district_id AS origin_zone_id,
    count(*) AS origin_count,
    current_count
FROM spikes
JOIN (SELECT *, ten_start AS window_start FROM arrivals) USING (zone_id, window_start)
JOIN district_points AS origin ON origin.x = pickup_x AND origin.y = pickup_y
WHERE zone_kind IN ('building', 'venue')
GROUP BY zone_id, window_start, district_id, current_count
WINDOW busiest_first AS (PARTITION BY zone_id, window_start ORDER BY count(*) DESC, district_id)
QUALIFY origin_rank <= 3
