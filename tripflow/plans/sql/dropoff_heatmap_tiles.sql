SELECT
    zoom_level,
    floor(x * 2 ^ zoom_level)::BIGINT AS tile_x,
    floor(y * 2 ^ zoom_level)::BIGINT AS tile_y,
    count(*) FILTER (taxi_type = 'yellow') AS yellow_count,
    count(*) FILTER (taxi_type = 'green') AS green_count
FROM fleet_trips, unnest([4, 6, 8, 10, 12]) AS levels(zoom_level)
WHERE has_dropoff
GROUP BY ALL
