SELECT
    now.zone_id,
    now.window_start,
    now.arrival_count,
    coalesce(sum(recent.arrival_count), 0)::BIGINT AS trailing_day_count
FROM dense_hourly_arrivals AS now
LEFT JOIN hourly_arrivals AS recent
    ON recent.zone_id = now.zone_id
    AND recent.window_start BETWEEN now.window_start - INTERVAL 23 HOUR AND now.window_start
WHERE now.zone_kind = 'district'
GROUP BY ALL
