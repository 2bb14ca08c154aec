WITH
event_edges AS (SELECT *, row_number() OVER () AS edge_no FROM fence_edges WHERE source = 'event'),
boxes AS (
    SELECT event_id, starts_at, ends_at, min(x1) AS west, max(x1) AS east
    FROM distinct_events JOIN event_edges ON fence_id = event_id
    WHERE starts_at < ends_at
    GROUP BY ALL
),
concurrent AS (
    SELECT
        a.event_id AS one,
        b.event_id AS other,
        greatest(a.starts_at, b.starts_at) AS overlap_start,
        least(a.ends_at, b.ends_at) AS overlap_end
    FROM boxes AS a JOIN boxes AS b ON a.west <= b.east AND b.west <= a.east
    WHERE one <> other AND overlap_start < overlap_end
),
-- Edges a and b meet at the share s of a and the share t of b.
edge_pairs AS (
    SELECT
        concurrent.*,
        a.edge_no,
        nullif((a.x2 - a.x1) * (b.y2 - b.y1) - (a.y2 - a.y1) * (b.x2 - b.x1), 0) AS d,
        ((b.x1 - a.x1) * (b.y2 - b.y1) - (b.y1 - a.y1) * (b.x2 - b.x1)) / d AS s,
        ((b.x1 - a.x1) * (a.y2 - a.y1) - (b.y1 - a.y1) * (a.x2 - a.x1)) / d AS t,
        abs(a.x1) <= 180 AND abs(a.y1) <= 90 AND (a.x1 <> 0 OR a.y1 <> 0)
            AND least(b.y1, b.y2) < a.y1 AND a.y1 <= greatest(b.y1, b.y2)
            AND a.x1 <= greatest(b.x1, b.x2)
            AND a.x1 <= (a.y1 - b.y1) * (b.x2 - b.x1) / (b.y2 - b.y1) + b.x1 AS ray_crosses
    FROM concurrent
    JOIN event_edges AS a ON a.fence_id = one
    JOIN event_edges AS b ON b.fence_id = other
)
SELECT DISTINCT
    least(one, other) AS event_a,
    greatest(one, other) AS event_b,
    overlap_start,
    overlap_end
FROM edge_pairs
GROUP BY one, other, overlap_start, overlap_end, edge_no
HAVING bool_or(s > 0 AND s < 1 AND t > 0 AND t < 1) OR count(*) FILTER (ray_crosses) % 2 = 1
