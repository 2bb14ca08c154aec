WITH
widths AS (SELECT unnest([5, 10, 30, 60]) AS window_minutes),
counts AS (
    SELECT
        window_minutes,
        zone_id,
        floor(epoch(dropoff) / (60 * window_minutes)) AS window_no,
        count(*) AS n
    FROM arrivals, widths
    GROUP BY ALL
),
pairs AS (
    SELECT window_minutes, zone_id, n, coalesce(earlier_n, 0) AS previous
    FROM counts
    LEFT JOIN (
        SELECT window_minutes, zone_id, window_no + 1 AS window_no, n AS earlier_n FROM counts
    ) USING (window_minutes, zone_id, window_no)
)
SELECT settings.*, count(zone_id) AS alert_count, count(DISTINCT zone_id) AS zone_count
FROM (
    SELECT *
    FROM widths, unnest([150, 200, 300]) AS f(factor_percent), unnest([5, 10, 50]) AS m(min_count)
) AS settings
LEFT JOIN pairs
    ON pairs.window_minutes = settings.window_minutes
    AND n >= min_count
    AND 100 * n >= factor_percent * previous
GROUP BY ALL
