SELECT
    *,
    concat_ws(
        ',',
        strftime(make_timestamp(epoch_us(window_start)), '%Y-%m-%dT%H:%M:%S.000Z'),
        strftime(make_timestamp(epoch_us(window_end)), '%Y-%m-%dT%H:%M:%S.000Z'),
        event_count
    ) AS csv_line
FROM (
    SELECT
        hour_start AS window_start,
        hour_start + INTERVAL 1 HOUR AS window_end,
        count(*) AS event_count
    FROM hourly_stream_lines
    WHERE closed_in IS NOT NULL
    GROUP BY ALL
)
