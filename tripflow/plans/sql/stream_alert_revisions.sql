WITH
paired AS (
    SELECT zone_id, delivery_no AS came_in, ten_start AS window_start, true AS is_own FROM arrivals
    UNION ALL
    SELECT zone_id, delivery_no, ten_start + INTERVAL 10 MINUTE, false FROM arrivals
),
states AS (
    SELECT
        delivery_no, zone_id, window_start,
        count(*) FILTER (NOT is_own) AS previous_count,
        count(*) FILTER (is_own) AS current_count,
        current_count >= greatest(10, 2 * previous_count) AS stands,
        count(*) FILTER (is_own AND came_in < delivery_no)
            >= greatest(10, 2 * count(*) FILTER (NOT is_own AND came_in < delivery_no)) AS stood
    FROM (SELECT DISTINCT delivery_no FROM taxi_trips) JOIN paired ON came_in <= delivery_no
    GROUP BY delivery_no, zone_id, window_start
    HAVING max(came_in) = delivery_no
)
SELECT
    delivery_no, zone_id, window_start,
    CASE WHEN NOT stood THEN 'raised' WHEN stands THEN 'revised' ELSE 'withdrawn' END AS change_kind,
    previous_count, current_count
FROM states
WHERE stood OR stands
