SELECT *, bool_or(arrival_count > count_before) OVER (PARTITION BY dropoff_date) AS day_rebuilt
FROM (
    SELECT
        dropoff_date,
        zone_id,
        count(*) AS arrival_count,
        count(*) FILTER (delivery_no < (SELECT max(delivery_no) FROM taxi_trips)) AS count_before
    FROM arrivals
    GROUP BY ALL
)
