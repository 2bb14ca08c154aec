SELECT
    ten_start AS window_start,
    ten_start + INTERVAL 10 MINUTE AS window_end,
    count(*) FILTER (at_goldman) AS goldman_count,
    count(*) FILTER (at_citigroup) AS citigroup_count
FROM kept_feed_trips
WHERE closed_in IS NOT NULL
GROUP BY ALL
