WITH RECURSIVE runs AS (
    SELECT zone_id, window_start, previous_count AS baseline_count, window_end, current_count
    FROM spikes
    UNION ALL
    SELECT runs.zone_id, runs.window_start, baseline_count, later.window_end, later.current_count
    FROM runs
    JOIN window_pairs
        AS later ON later.zone_id = runs.zone_id AND later.window_start = runs.window_end
    WHERE later.current_count >= 10 AND later.current_count >= 2 * baseline_count
)
SELECT
    zone_id,
    window_start,
    baseline_count,
    max(window_end) AS surge_end,
    max(current_count) AS peak_count,
    sum(current_count)::BIGINT AS arrival_count
FROM runs
GROUP BY ALL
