SELECT
    hour_start AS window_start,
    count(*) FILTER (NOT is_late) AS published_count,
    count(*) FILTER (is_late) AS late_count,
    count(*) AS corrected_count,
    max(delivery_no) FILTER (is_late) AS last_late_delivery_no
FROM hourly_stream_lines
GROUP BY ALL
HAVING late_count > 0
