SELECT
    zone_id,
    hour_start AS window_start,
    count(*) AS arrival_count,
    min(delivery_no) AS first_delivery_no,
    max(delivery_no) AS last_delivery_no
FROM arrivals
GROUP BY ALL
