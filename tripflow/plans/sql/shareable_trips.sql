WITH
rides AS (
    SELECT *, row_number() OVER () AS ride_no
    FROM (
        SELECT DISTINCT pickup_datetime AS began, pickup_x, pickup_y, x, y
        FROM fleet_trips
        WHERE has_pickup AND has_dropoff AND began IS NOT NULL
    )
),
accompanied AS (
    SELECT DISTINCT a.ride_no
    FROM rides AS a
    JOIN rides AS b
        ON b.began BETWEEN a.began - INTERVAL 300 SECOND AND a.began + INTERVAL 300 SECOND
    WHERE a.ride_no <> b.ride_no
        AND ((a.x - b.x) * 84000) ^ 2 + ((a.y - b.y) * 111000) ^ 2 <= 90000
        AND ((a.pickup_x - b.pickup_x) * 84000) ^ 2 + ((a.pickup_y - b.pickup_y) * 111000) ^ 2
            <= 90000
)
SELECT
    time_bucket(INTERVAL 1 HOUR, began) AS window_start,
    count(*) AS ride_count,
    count(accompanied.ride_no) AS shareable_count
FROM rides LEFT JOIN accompanied USING (ride_no)
GROUP BY ALL
