WITH counts AS (
    SELECT zone, label, ten_start + INTERVAL 10 MINUTE AS window_end, count(*) AS n
    FROM kept_feed_trips JOIN office_points USING (x, y) JOIN offices USING (zone)
    WHERE closed_in IS NOT NULL
    GROUP BY ALL
)
SELECT
    format(
        'The number of arrivals to {} has doubled from {} to {} at {}',
        now.label, coalesce(earlier.n, 0), now.n, make_timestamp(epoch_us(now.window_end))
    ) AS message
FROM counts AS now
LEFT JOIN counts AS earlier
    ON earlier.zone = now.zone AND earlier.window_end + INTERVAL 10 MINUTE = now.window_end
WHERE now.n >= 10 AND now.n >= 2 * coalesce(earlier.n, 0)
