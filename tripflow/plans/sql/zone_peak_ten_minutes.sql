WITH
moments AS (
    SELECT zone_id, dropoff_date, ten_start, dropoff, count(*) AS n FROM arrivals GROUP BY ALL
),
spans AS (
    SELECT
        *,
        sum(n) OVER (PARTITION BY zone_id, ten_start) AS aligned_count,
        sum(n) OVER (
            PARTITION BY zone_id ORDER BY epoch_us(dropoff)
            RANGE BETWEEN CURRENT ROW AND 599999999 FOLLOWING
        ) AS span_count
    FROM moments
)
SELECT
    zone_id,
    dropoff_date,
    first(dropoff ORDER BY span_count DESC, dropoff) AS peak_start,
    max(span_count)::BIGINT AS peak_count,
    max(aligned_count)::BIGINT AS aligned_peak_count
FROM spans
GROUP BY ALL
