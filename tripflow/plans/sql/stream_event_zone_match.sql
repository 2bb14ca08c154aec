SELECT
    event_id,
    trip_id,
    dropoff AS dropoff_datetime,
    greatest(e.delivery_no, d.delivery_no) AS matched_in
FROM distinct_events AS e JOIN event_dropoffs AS d USING (event_id)
WHERE starts_at <= dropoff AND dropoff < ends_at
