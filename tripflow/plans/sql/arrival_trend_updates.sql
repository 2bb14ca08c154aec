SELECT
    delivery_no,
    ten_start AS window_start,
    ten_start + INTERVAL 10 MINUTE AS window_end,
    (sum(count(*) FILTER (at_goldman)) OVER so_far)::BIGINT AS goldman_count,
    (sum(count(*) FILTER (at_citigroup)) OVER so_far)::BIGINT AS citigroup_count
FROM kept_feed_trips
GROUP BY delivery_no, ten_start
WINDOW so_far AS (PARTITION BY ten_start ORDER BY delivery_no)
