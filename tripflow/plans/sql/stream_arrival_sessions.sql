WITH moments AS (
    SELECT
        zone_id,
        dropoff,
        count(*) AS n,
        dropoff > lag(dropoff) OVER (PARTITION BY zone_id ORDER BY dropoff) + INTERVAL 300 SECOND
            AS follows_a_pause
    FROM arrivals
    WHERE zone_kind IN ('building', 'venue')
    GROUP BY zone_id, dropoff
)
SELECT
    zone_id,
    min(dropoff) AS first_arrival,
    max(dropoff) AS last_arrival,
    sum(n)::BIGINT AS arrival_count
FROM (
    SELECT *, count(*) FILTER (follows_a_pause) OVER (PARTITION BY zone_id ORDER BY dropoff) AS wave
    FROM moments
)
GROUP BY zone_id, wave
