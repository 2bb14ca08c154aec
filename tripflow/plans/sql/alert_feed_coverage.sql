SELECT
    *,
    previous_minutes = 0 OR current_count * previous_minutes < 2 * previous_count * current_minutes
        AS is_suspect
FROM (
    SELECT
        office_spikes.*,
        count(*) FILTER (file_minute < window_start) AS previous_minutes,
        count(*) FILTER (file_minute >= window_start) AS current_minutes
    FROM office_spikes
    LEFT JOIN feed_files
        ON file_minute >= window_start - INTERVAL 10 MINUTE AND file_minute < window_end
    GROUP BY ALL
)
