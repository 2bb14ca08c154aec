SELECT
    file_minute + INTERVAL 1 MINUTE AS gap_start,
    lead(file_minute) OVER in_order AS gap_end,
    (epoch_us(gap_end) - epoch_us(gap_start)) // 60000000 AS missing_minutes,
    n AS lines_before,
    lead(n) OVER in_order AS lines_after
FROM feed_files
WHERE file_minute IS NOT NULL
WINDOW in_order AS (ORDER BY file_minute)
QUALIFY missing_minutes > 0
