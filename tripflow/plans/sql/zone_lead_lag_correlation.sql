WITH series AS (
    SELECT zone_id, hour_no, arrival_count AS n
    FROM dense_hourly_arrivals WHERE zone_kind = 'district'
)
SELECT
    a.zone_id AS leader_zone_id,
    b.zone_id AS follower_zone_id,
    (335 * sum(a.n * b.n) - sum(a.n) * sum(b.n)) / nullif(
        sqrt((335 * sum(a.n * a.n) - sum(a.n) ^ 2) * (335 * sum(b.n * b.n) - sum(b.n) ^ 2)), 0
    ) AS correlation
FROM series AS a JOIN series AS b ON b.hour_no = a.hour_no + 1 AND a.zone_id <> b.zone_id
GROUP BY ALL
HAVING correlation >= 0.5
