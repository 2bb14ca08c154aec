"""Compute zone and fleet activity metrics over time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    seconds_between,
    add_seconds,
    utc_date,
    window_index,
    window_start,
)
from tripflow.functions.geometry import Point
from tripflow.functions.trips import (
    EVENT_TIME,
    dropoff_point,
    duration_seconds,
    is_fleet_trip,
    pickup_point,
)
from tripflow.operators.ordering import with_next_values
from tripflow.operators.records import filter_fleet_trips
from tripflow.operators.skew import join_lookup
from tripflow.operators.zones import index_zones
from tripflow.sources.layouts import FLEETS
from tripflow.storage.workspace import materialize


def zone_visits(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return a row per timestamped fleet pickup or drop-off and containing zone, in one pass."""

    def build_event(is_arrival: bool, time_col: str, point: Point) -> Column:
        flag = F.lit(is_arrival).alias("is_arrival")
        return F.struct(
            flag, F.col(time_col).alias("time"), point.x.alias("x"), point.y.alias("y")
        )

    endpoints = F.array(
        build_event(True, EVENT_TIME, dropoff_point()),
        build_event(False, "pickup_datetime", pickup_point()),
    )
    events = (
        filter_fleet_trips(trips)
        .select("trip_id", F.inline(endpoints))
        .filter("time IS NOT NULL")
    )
    return (
        index_zones(zones).match(events, Point(F.col("x"), F.col("y"))).drop("x", "y")
    )


def net_flow(visits: DataFrame, width: int = HOUR) -> DataFrame:
    """Count arrivals and departures per zone and window, with running net flow since midnight."""
    counts = visits.groupBy(
        "zone_id", window_start("time", width).alias("window_start")
    ).agg(
        F.count_if("is_arrival").alias("arrival_count"),
        F.count_if(~F.col("is_arrival")).alias("departure_count"),
    )
    day_window = Window.partitionBy(
        "zone_id", window_index("window_start", DAY)
    ).orderBy("window_start")
    running_net = F.sum(F.col("arrival_count") - F.col("departure_count")).over(
        day_window
    )
    return counts.withColumn("running_net", running_net)


def next_departures(visits: DataFrame) -> DataFrame:
    """Find the first other trip to leave the zone strictly after each arrival, and the wait time.

    This is a forward as-of join on each zone's distinct timestamps, so simultaneous arrivals
    collapse to one row. It looks two departures ahead because the first may belong to the same trip.
    """
    visits = materialize(visits)
    arrivals = visits.filter("is_arrival")
    join_keys = ["zone_id", "time"]
    rank_window = Window.partitionBy(*join_keys).orderBy("trip_id")
    departures = (
        visits.filter("NOT is_arrival")
        .withColumn("rank", F.row_number().over(rank_window))
        .filter("rank <= 2")
        .select(
            *join_keys, "is_arrival", F.struct("trip_id", "time").alias("departure")
        )
    )
    timeline = departures.unionByName(
        arrivals.select(*join_keys, "is_arrival").distinct(), allowMissingColumns=True
    )
    sort_keys = ["time", "is_arrival", "departure"]
    with_next = with_next_values(
        materialize(timeline), "departure", sort_keys, ["zone_id"], 2, HOUR
    )

    is_same_trip = F.get("following", 0).trip_id == F.col("trip_id")
    departure = F.get("following", is_same_trip.cast("int"))
    departure_lookup = with_next.filter("is_arrival").select(*join_keys, "following")
    return join_lookup(arrivals, departure_lookup, join_keys, row_bytes=160).select(
        "trip_id",
        "zone_id",
        departure.trip_id.alias("next_trip_id"),
        seconds_between("time", departure.time).alias("wait_seconds"),
    )


def daily_peaks(arrivals: DataFrame, width: int = 10 * MINUTE) -> DataFrame:
    """Find each zone's daily peak arrivals over sliding and tumbling windows of ``width`` seconds.

    A sliding window starts at each arrival. Its count is that of the tumbling window it starts in,
    minus arrivals before its start, plus the next window's arrivals before its end. Shifting the
    next window back by ``width`` reduces this to one running sum, so no task sorts more than two
    windows' distinct timestamps.
    """
    time, count = F.col(EVENT_TIME), F.col("count")
    exit_delta = F.struct(
        time.alias("time"), count.alias("own"), (-count).alias("change")
    )
    entry_delta = F.struct(
        add_seconds(time, -width).alias("time"),
        F.lit(0).alias("own"),
        count.alias("change"),
    )
    deltas = (
        arrivals.groupBy("zone_id", EVENT_TIME)
        .count()
        .select("zone_id", F.inline(F.array(exit_delta, entry_delta)))
        .withColumn("window_no", window_index("time", width))
    )
    window_spec = Window.partitionBy("window_no", "zone_id").orderBy("time", "change")
    full_frame = window_spec.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_frame = window_spec.rowsBetween(Window.unboundedPreceding, 0)
    sliding_counts = (
        deltas.withColumn("aligned", F.sum("own").over(full_frame))
        .withColumn("net", F.sum("change").over(running_frame))
        .filter("own > 0")
        .withColumn("span_count", F.expr("aligned + net + own"))
    )
    group_keys = ["zone_id", "dropoff_date"]
    return (
        sliding_counts.withColumn("dropoff_date", utc_date("time"))
        .groupBy(*group_keys, "span_count")
        .agg(F.min("time").alias("time"), F.max("aligned").alias("aligned"))
        .groupBy(*group_keys)
        .agg(
            F.max_by("time", "span_count").alias("peak_start"),
            F.max("span_count").alias("peak_count"),
            F.max("aligned").alias("aligned_peak_count"),
        )
    )


def count_active_trips(trips: DataFrame, step: int = MINUTE) -> DataFrame:
    """Count active trips per fleet at each minute boundary, omitting minutes with none.

    Each trip emits +1 at its first minute and -1 after its last, avoiding a row per trip-minute.
    Trips longer than a day are excluded, so one split at midnight lets days be summed independently.
    """
    steps_per_day = DAY // step
    start, stop = (
        window_index(F.timestamp_micros(F.unix_micros(time_col) - 1), step) + 1
        for time_col in ("pickup_datetime", EVENT_TIME)
    )
    intervals = (
        filter_fleet_trips(trips)
        .filter(duration_seconds().between(1, DAY))
        .select("taxi_type", start.alias("first"), stop.alias("stop"))
        .filter("first < stop")
    )
    start = F.col("first")
    stop = F.col("stop")
    day = F.col("day")
    start_delta = F.struct(
        F.greatest(start, day * steps_per_day).alias("minute"), F.lit(1).alias("change")
    )
    stop_delta = F.struct(
        F.least(stop, (day + 1) * steps_per_day).alias("minute"),
        F.lit(-1).alias("change"),
    )
    days = F.sequence(
        F.floor(start / steps_per_day), F.floor((stop - 1) / steps_per_day)
    )
    fleet_sums = (
        F.sum(F.col("change") * is_fleet_trip(fleet).cast("int")).alias(fleet)
        for fleet in FLEETS
    )
    deltas = (
        intervals.withColumn("day", F.explode(days))
        .select("taxi_type", day, F.inline(F.array(start_delta, stop_delta)))
        .groupBy(day, "minute")
        .agg(*fleet_sums)
    )
    day_window = Window.partitionBy(day).orderBy("minute")
    counts = {f"{fleet}_count": F.sum(fleet).over(day_window) for fleet in FLEETS}
    return (
        deltas.withColumns({**counts, "until": F.lead("minute").over(day_window)})
        .filter(F.greatest(*counts) > 0)
        .withColumn("minute", F.explode(F.sequence("minute", F.col("until") - 1)))
        .select(
            F.timestamp_seconds(F.col("minute") * step).alias("minute_start"), *counts
        )
    )
