SELECT
    ten_start AS window_start,
    ten_start + INTERVAL 10 MINUTE AS window_end,
    count(*) FILTER (at_goldman) AS goldman_count,
    count(*) FILTER (at_citigroup) AS citigroup_count,
    row_number() OVER (ORDER BY ten_start) AS row_position
FROM feed_trips
GROUP BY ten_start
