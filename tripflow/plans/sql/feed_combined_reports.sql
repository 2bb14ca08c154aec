SELECT
    window_start,
    event_count,
    (
        SELECT count(*) FROM feed_trips
        WHERE hour_start = hours.window_start AND (at_goldman OR at_citigroup)
    ) AS arrival_count,
    (
        SELECT count(*) FROM office_spikes
        WHERE time_bucket(INTERVAL 1 HOUR, office_spikes.window_start) = hours.window_start
    ) AS alert_count
FROM (
    SELECT hour_start AS window_start, count(*) AS event_count FROM timed_lines GROUP BY ALL
) AS hours
