WITH ranks AS (
    SELECT
        window_start,
        (row_number() OVER (PARTITION BY window_start ORDER BY arrival_count DESC, zone_id))::INT
            AS zone_rank,
        zone_id,
        arrival_count
    FROM hourly_arrivals
    WHERE zone_kind = 'building'
)
SELECT now.*, earlier.zone_rank AS previous_rank
FROM ranks AS now
LEFT JOIN ranks AS earlier
    ON earlier.zone_id = now.zone_id AND earlier.window_start + INTERVAL 1 HOUR = now.window_start
WHERE now.zone_rank <= 5
