-- Terms that the statements have in common. DuckDB evaluates only those that a statement uses.
WITH
-- The raw feed, field by field. Lists count from 1.
line_fields AS (
    SELECT
        *,
        string_split(line_text, ',') AS fields,
        [nullif(f, '') FOR f IN fields] AS texts,
        [if(regexp_full_match(f, '-?[0-9]{1,9}'), try_cast(f AS INT), NULL) FOR f IN fields]
            AS ints,
        [
            if(regexp_full_match(f, '-?[0-9]+(\.[0-9]+)?'), try_cast(f AS DOUBLE), NULL)
            FOR f IN fields
        ] AS doubles,
        [
            if(
                regexp_full_match(f, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                    AND f NOT LIKE '0000%',
                try_cast(f || '+00' AS TIMESTAMPTZ),
                NULL
            )
            FOR f IN fields
        ] AS times
    FROM trip_lines
),
typed_lines AS (
    SELECT
        texts[1] AS taxi_type,
        texts[2] AS vendor_id,
        times[3] AS pickup_datetime,
        times[4] AS dropoff_datetime,
        if(yellow, ints[5], ints[11]) AS passenger_count,
        if(yellow, doubles[6], doubles[12]) AS trip_distance,
        doubles[7] AS pickup_longitude,
        doubles[8] AS pickup_latitude,
        if(yellow, ints[9], ints[6]) AS rate_code_id,
        if(yellow, texts[10], texts[5]) AS store_and_fwd_flag,
        if(yellow, doubles[11], doubles[9]) AS dropoff_longitude,
        if(yellow, doubles[12], doubles[10]) AS dropoff_latitude,
        if(yellow, ints[13], ints[21]) AS payment_type,
        if(yellow, doubles[14], doubles[13]) AS fare_amount,
        if(yellow, doubles[15], doubles[14]) AS extra,
        if(yellow, doubles[16], doubles[15]) AS mta_tax,
        if(yellow, doubles[17], doubles[16]) AS tip_amount,
        if(yellow, doubles[18], doubles[17]) AS tolls_amount,
        if(yellow, NULL, doubles[18]) AS ehail_fee,
        doubles[19] AS improvement_surcharge,
        doubles[20] AS total_amount,
        if(yellow, NULL, ints[22]) AS trip_type
    FROM (SELECT *, fields[1] = 'yellow' AS yellow FROM line_fields)
    WHERE fields[1] IN ('yellow', 'green')
),
timed_lines AS (
    SELECT
        file_name, line_no, delivery_no, line_text,
        fields[1] AS taxi_type,
        times[4] AS dropoff,
        time_bucket(INTERVAL 1 HOUR, dropoff) AS hour_start,
        time_bucket(INTERVAL 10 MINUTE, dropoff) AS ten_start,
        CASE taxi_type WHEN 'yellow' THEN doubles[11] WHEN 'green' THEN doubles[9] END AS x,
        CASE taxi_type WHEN 'yellow' THEN doubles[12] WHEN 'green' THEN doubles[10] END AS y
    FROM line_fields
    WHERE dropoff IS NOT NULL
),
feed_files AS (
    SELECT
        to_timestamp(epoch(try_strptime(file_name, 'feed-%Y-%m-%d-%H%M.csv'))) AS file_minute,
        count(*) AS n
    FROM trip_lines
    WHERE regexp_full_match(file_name, 'feed-\d{4}-\d\d-\d\d-([01]\d|2[0-3])[0-5]\d\.csv')
    GROUP BY ALL
),
-- A delivery's clock is the latest drop-off so far.
line_clocks AS (
    SELECT delivery_no, max(max(dropoff)) OVER (ORDER BY delivery_no) AS clock
    FROM timed_lines
    GROUP BY delivery_no
),
-- The lines as an hourly stream with a delay of one hour sees them.
hourly_stream_lines AS (
    SELECT *, coalesce(delivery_no > closed_in, false) AS is_late
    FROM timed_lines, (
        SELECT min(line_clocks.delivery_no) AS closed_in
        FROM line_clocks
        WHERE clock >= hour_start + INTERVAL 2 HOUR
    )
),

fleet_trips AS (
    SELECT
        *,
        dropoff_datetime AS dropoff,
        time_bucket(INTERVAL 1 HOUR, dropoff) AS hour_start,
        time_bucket(INTERVAL 10 MINUTE, dropoff) AS ten_start,
        make_timestamp(epoch_us(dropoff))::DATE AS dropoff_date,
        floor((epoch_us(dropoff) - epoch_us(pickup_datetime)) / 1e6)::BIGINT AS seconds,
        dropoff_longitude AS x, dropoff_latitude AS y,
        pickup_longitude AS pickup_x, pickup_latitude AS pickup_y,
        (isfinite(x + y) AND abs(x) <= 180 AND abs(y) <= 90 AND (x <> 0 OR y <> 0)) IS TRUE
            AS has_dropoff,
        (
            isfinite(pickup_x + pickup_y) AND abs(pickup_x) <= 180 AND abs(pickup_y) <= 90
            AND (pickup_x <> 0 OR pickup_y <> 0)
        ) IS TRUE AS has_pickup
    FROM taxi_trips
    WHERE taxi_type IN ('yellow', 'green')
),
trip_clocks AS (
    SELECT delivery_no, max(max(dropoff)) OVER (ORDER BY delivery_no) AS clock
    FROM fleet_trips
    GROUP BY delivery_no
),

-- The two office buildings, with the longitudes and the latitudes of their corners.
offices(zone, label, xs, ys) AS (
    VALUES
        (
            'goldman', 'Goldman Sachs',
            [-74.0141012, -74.013777, -74.0141027, -74.0144185]::DOUBLE[],
            [40.7152191, 40.7152275, 40.7138745, 40.7140753]::DOUBLE[]
        ),
        (
            'citigroup', 'Citigroup',
            [-74.011869, -74.009867, -74.010140, -74.012083]::DOUBLE[],
            [40.7217236, 40.721493, 40.720053, 40.720267]::DOUBLE[]
        )
),
office_edges AS (
    SELECT zone, xs[i] AS x1, ys[i] AS y1, xs[i % 4 + 1] AS x2, ys[i % 4 + 1] AS y2
    FROM (SELECT *, generate_subscripts(xs, 1) AS i FROM offices)
),
office_points AS (
    SELECT zone, x, y
    FROM (SELECT x, y FROM timed_lines UNION SELECT x, y FROM fleet_trips WHERE has_dropoff)
    JOIN office_edges ON least(y1, y2) < y AND y <= greatest(y1, y2)
    WHERE x <= greatest(x1, x2) AND x <= (y - y1) * (x2 - x1) / (y2 - y1) + x1
    GROUP BY ALL
    HAVING count(*) % 2 = 1
),
office_flags AS (
    SELECT
        trip_id,
        ten_start,
        count(*) FILTER (zone = 'goldman') > 0 AS at_goldman,
        count(*) FILTER (zone = 'citigroup') > 0 AS at_citigroup
    FROM fleet_trips LEFT JOIN office_points USING (x, y)
    GROUP BY trip_id, ten_start
),
feed_trips AS (
    SELECT
        timed_lines.*,
        coalesce('goldman' IN hits, false) AS at_goldman,
        coalesce('citigroup' IN hits, false) AS at_citigroup
    FROM timed_lines
    LEFT JOIN (SELECT x, y, list(zone) AS hits FROM office_points GROUP BY ALL) USING (x, y)
    WHERE taxi_type IN ('yellow', 'green')
),
office_counts AS (
    SELECT zone, ten_start, count(*) AS n
    FROM feed_trips JOIN office_points USING (x, y)
    GROUP BY ALL
),
office_spikes AS (
    SELECT
        now.zone,
        now.ten_start AS window_start,
        now.ten_start + INTERVAL 10 MINUTE AS window_end,
        coalesce(earlier.n, 0) AS previous_count,
        now.n AS current_count
    FROM office_counts AS now
    LEFT JOIN office_counts AS earlier
        ON earlier.zone = now.zone AND earlier.ten_start + INTERVAL 10 MINUTE = now.ten_start
    WHERE current_count >= 10 AND current_count >= 2 * previous_count
),
-- The feed's trips that a ten-minute stream with a delay of four hours keeps.
kept_feed_trips AS (
    WITH clocks AS (SELECT delivery_no, max(dropoff) AS clock FROM feed_trips GROUP BY ALL)
    SELECT
        *,
        (
            SELECT min(delivery_no) FROM clocks WHERE clock >= ten_start + INTERVAL 250 MINUTE
        ) AS closed_in
    FROM feed_trips
    WHERE closed_in IS NULL OR delivery_no <= closed_in
),

distinct_events AS (SELECT DISTINCT ON (event_id) * FROM event_zones),
fences AS (
    SELECT
        *,
        len([v FOR v IN ring IF isfinite(v.longitude) AND isfinite(v.latitude)]) = len(ring)
            AS is_finite,
        coalesce(is_finite AND len(ring) >= 3, false) AS is_usable
    FROM (
        SELECT 'zone' AS source, zone_id AS fence_id, ring FROM zones
        UNION ALL
        SELECT 'event', event_id, ring FROM distinct_events
    )
),
fence_edges AS (
    SELECT
        source, fence_id,
        a.longitude AS x1, a.latitude AS y1, b.longitude AS x2, b.latitude AS y2
    FROM (
        SELECT source, fence_id, unnest(ring) AS a, unnest(ring[2:] || ring[:1]) AS b
        FROM fences
        WHERE is_usable
    )
),
-- The even-odd rule, for every valid end of a trip against every edge.
fenced_points AS (
    SELECT source, fence_id, x, y
    FROM (
        SELECT x, y FROM fleet_trips WHERE has_dropoff
        UNION
        SELECT pickup_x, pickup_y FROM fleet_trips WHERE has_pickup
    )
    JOIN fence_edges ON least(y1, y2) < y AND y <= greatest(y1, y2)
    WHERE x <= least(greatest(x1, x2), (y - y1) * (x2 - x1) / (y2 - y1) + x1)
    GROUP BY ALL
    HAVING count(*) % 2 = 1
),
zone_points AS (
    SELECT zone_id, zone_kind, x, y
    FROM fenced_points JOIN zones ON source = 'zone' AND fence_id = zone_id
),
district_points AS (
    SELECT min(zone_id) AS district_id, x, y
    FROM zone_points WHERE zone_kind = 'district' GROUP BY ALL
),
event_dropoffs AS (
    SELECT fence_id AS event_id, trip_id, delivery_no, dropoff
    FROM fleet_trips JOIN fenced_points USING (x, y)
    WHERE source = 'event'
),
arrivals AS (SELECT * FROM fleet_trips JOIN zone_points USING (x, y) WHERE dropoff IS NOT NULL),
hourly_arrivals AS (
    SELECT zone_id, zone_kind, hour_start AS window_start, count(*) AS arrival_count
    FROM arrivals
    GROUP BY ALL
),
window_pairs AS (
    WITH counts AS (SELECT zone_id, ten_start, count(*) AS n FROM arrivals GROUP BY ALL)
    SELECT
        now.zone_id,
        now.ten_start AS window_start,
        now.ten_start + INTERVAL 10 MINUTE AS window_end,
        coalesce(earlier.n, 0) AS previous_count,
        now.n AS current_count
    FROM counts AS now
    LEFT JOIN counts AS earlier
        ON earlier.zone_id = now.zone_id AND earlier.ten_start + INTERVAL 10 MINUTE = now.ten_start
),
spikes AS (
    SELECT * FROM window_pairs WHERE current_count >= 10 AND current_count >= 2 * previous_count
),
-- The zones' counts that a ten-minute stream with a delay of four hours closes.
closed_counts AS (
    SELECT zone_id, hour_start, ten_start, closed_in, count(*) AS n
    FROM (
        SELECT
            *,
            (
                SELECT min(delivery_no) FROM trip_clocks
                WHERE clock >= ten_start + INTERVAL 250 MINUTE
            ) AS closed_in
        FROM arrivals
    )
    WHERE delivery_no <= closed_in
    GROUP BY ALL
),
closed_spikes AS (
    SELECT
        now.zone_id,
        now.ten_start AS window_start,
        now.ten_start + INTERVAL 10 MINUTE AS window_end,
        coalesce(earlier.n, 0) AS previous_count,
        now.n AS current_count,
        now.closed_in AS emitted_in
    FROM closed_counts AS now
    LEFT JOIN closed_counts AS earlier
        ON earlier.zone_id = now.zone_id AND earlier.ten_start + INTERVAL 10 MINUTE = now.ten_start
    WHERE current_count >= 10 AND current_count >= 2 * previous_count
),
fortnight_hours AS (
    SELECT
        range AS hour_no,
        TIMESTAMPTZ '2021-11-01 00:00:00+00' + to_hours(range) AS window_start
    FROM range(336)
),
dense_hourly_arrivals AS (
    SELECT
        zone_id,
        grid.zone_kind,
        hour_no,
        window_start,
        coalesce(arrival_count, 0) AS arrival_count
    FROM (SELECT zone_id, zone_kind, hour_no, window_start FROM zones, fortnight_hours) AS grid
    LEFT JOIN hourly_arrivals USING (zone_id, window_start)
)
