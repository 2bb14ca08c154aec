-- Edges a and b meet at the share s of a and the share t of b.
WITH crossings AS (
    SELECT DISTINCT source, fence_id, true AS crosses
    FROM (
        SELECT
            source,
            fence_id,
            nullif((a.x2 - a.x1) * (b.y2 - b.y1) - (a.y2 - a.y1) * (b.x2 - b.x1), 0) AS d,
            ((b.x1 - a.x1) * (b.y2 - b.y1) - (b.y1 - a.y1) * (b.x2 - b.x1)) / d AS s,
            ((b.x1 - a.x1) * (a.y2 - a.y1) - (b.y1 - a.y1) * (a.x2 - a.x1)) / d AS t
        FROM fence_edges AS a JOIN fence_edges AS b USING (source, fence_id)
    )
    WHERE s > 0 AND s < 1 AND t > 0 AND t < 1
),
areas AS (
    SELECT source, fence_id, abs(sum((x1 - x0) * (y2 - y0) - (x2 - x0) * (y1 - y0))) / 2 AS area
    FROM (
        SELECT *, min(x1) OVER own AS x0, min(y1) OVER own AS y0
        FROM fence_edges
        WINDOW own AS (PARTITION BY source, fence_id)
    )
    GROUP BY ALL
)
SELECT
    source,
    fence_id,
    len(ring)::INT AS vertex_count,
    CASE
        WHEN ring IS NULL OR len(ring) = 0 THEN 'missing'
        WHEN NOT is_finite THEN 'bad_vertex'
        WHEN len(list_distinct(ring)) < 3 THEN 'too_short'
        WHEN crosses THEN 'self_crossing'
        ELSE 'ok'
    END AS status,
    if(status = 'ok', area * 84000 * 111000, NULL) AS area_m2
FROM fences
LEFT JOIN crossings USING (source, fence_id)
LEFT JOIN areas USING (source, fence_id)
