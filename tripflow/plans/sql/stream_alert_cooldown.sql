WITH RECURSIVE
numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY zone_id ORDER BY window_start) AS spike_no
    FROM closed_spikes
),
sent AS (
    SELECT zone_id, window_start, spike_no, 0::BIGINT AS muted_before
    FROM numbered WHERE spike_no = 1
    UNION ALL
    SELECT
        zone_id,
        min(later.window_start),
        min(later.spike_no),
        min(later.spike_no - sent.spike_no) - 1
    FROM sent JOIN numbered AS later USING (zone_id)
    WHERE later.window_start >= sent.window_start + INTERVAL 60 MINUTE
    GROUP BY zone_id
)
SELECT zone_id, window_start, current_count, muted_before
FROM sent JOIN numbered USING (zone_id, window_start)
