SELECT
    (3 - bit_count(grouping(zone_id, dropoff_date, taxi_type)))::INT AS detail_level,
    zone_id,
    dropoff_date,
    taxi_type,
    count(*) AS arrival_count,
    coalesce(sum(passenger_count), 0)::BIGINT AS passenger_total,
    sum(if(abs(total_amount) <= 1e9, round(total_amount * 100), 0)::BIGINT)::BIGINT AS total_cents,
    sum(if(abs(tip_amount) <= 1e9, round(tip_amount * 100), 0)::BIGINT)::BIGINT AS tip_cents
FROM arrivals
WHERE zone_kind = 'borough'
GROUP BY ROLLUP (zone_id, dropoff_date, taxi_type)
HAVING arrival_count > 0
