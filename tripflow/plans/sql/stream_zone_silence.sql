WITH kept AS (
    SELECT zone_id, ten_start + INTERVAL 10 MINUTE AS silent_from, max(dropoff) AS last_arrival
    FROM arrivals
    WHERE NOT EXISTS (
        SELECT 1 FROM trip_clocks
        WHERE trip_clocks.delivery_no < arrivals.delivery_no
            AND clock >= ten_start + INTERVAL 70 MINUTE
    )
    GROUP BY ALL
)
SELECT
    *,
    (SELECT min(delivery_no) FROM trip_clocks WHERE clock >= silent_from + INTERVAL 2 HOUR)
        AS emitted_in
FROM kept
WHERE emitted_in IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM kept AS later
    WHERE later.zone_id = kept.zone_id
        AND later.silent_from > kept.silent_from
        AND later.silent_from <= kept.silent_from + INTERVAL 1 HOUR
)
