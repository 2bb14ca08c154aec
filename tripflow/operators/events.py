"""Temporary geofences, which are active for a period and grow in number with trip volume.

Join keys include a time slot as well as a grid cell, so a trip is compared only with events nearby
in space and time. Long periods use wider slots, which bounds how often an event is replicated.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.clock import (
    HOUR,
    MINUTE,
    add_seconds,
    window_index,
    window_start,
)
from tripflow.functions.geometry import Box, is_usable_ring, ring_bounding_box
from tripflow.functions.rings import rings_overlap
from tripflow.functions.trips import EVENT_TIME, dropoff_point
from tripflow.operators.geofence import FenceIndex
from tripflow.operators.records import filter_timed_trips
from tripflow.operators.skew import BROADCAST_LIMIT_BYTES, salted_join, split_hot_rows
from tripflow.storage.workspace import materialize_with_metrics

_BUCKET_SECONDS = 5 * MINUTE
_LOCATION_COLUMNS = ("dropoff_longitude", "dropoff_latitude")
_BUCKET_KEYS = (EVENT_TIME, *_LOCATION_COLUMNS)
_TIME_BOUNDARIES = ("early_from", "opens_at", "ends_at")

# Size of the level 0 space-time boxes, how many an event may span, and the scale factor per level.
_SLOT_SECONDS = 4 * HOUR
_MAX_SLOTS = 32
_CELL_DEGREES = 1 / 256
_MAX_CELLS_ACROSS = 16
_LEVEL_STEP = 16
_LEVEL_COUNT = 8
# Join cost is quadratic in the number of events per space-time box, so keep salt buckets small.
_EVENTS_PER_SALT = 1_000


def filter_valid_events(events: DataFrame) -> DataFrame:
    """Return the events that have a usable ring and end after they start."""
    return events.filter(
        (F.col("starts_at") < F.col("ends_at")) & is_usable_ring(F.col("ring"))
    )


def match_events(
    trips: DataFrame,
    events: DataFrame,
    where: Column | None = None,
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Return one row per trip and valid event whose ring and period contain the drop-off.

    A period includes ``starts_at`` and excludes ``ends_at``. Pairs must also satisfy ``where``.
    """
    level = _grid_level(_period_in_slots() / _MAX_SLOTS)
    events, metrics = materialize_with_metrics(events, levels=F.collect_set(level))
    slots = F.sequence(
        _time_slot_key("starts_at", level),
        _time_slot_key("ends_at", level),
        F.lit(_LEVEL_COUNT),
    )
    index = FenceIndex.build(
        events.withColumn("slot", F.explode(slots)), broadcast_limit
    )

    trip_slots = F.array(
        *(
            _time_slot_key(EVENT_TIME, F.lit(level))
            for level in metrics["levels"] or [0]
        )
    )
    dropoff_time = F.col(EVENT_TIME)
    in_period = (dropoff_time >= F.col("starts_at")) & (dropoff_time < F.col("ends_at"))
    return index.match(
        trips.withColumn("slot", F.explode(trip_slots)),
        dropoff_point(),
        on=["slot"],
        where=in_period if where is None else in_period & where,
    ).drop("slot")


def event_attendance(
    trips: DataFrame,
    events: DataFrame,
    lead_seconds: int = HOUR,
    busy_spot_rows: int = 20_000,
) -> DataFrame:
    """Return each event's arrival count, first arrival and count in the ``lead_seconds`` before it.

    Drop-offs at hot locations are pre-aggregated into short time buckets, so that rows from a taxi
    rank do not fan out across every event covering it. A bucket is expanded again only for an event
    with a time boundary inside it. Every other drop-off is treated as a bucket of size one.
    """
    early_from = add_seconds("starts_at", -lead_seconds)
    fences = _distinct_valid_events(events).withColumns(
        {
            "early_from": early_from,
            "opens_at": F.col("starts_at"),
            "starts_at": window_start(early_from, _BUCKET_SECONDS),
        }
    )
    dropoffs = filter_timed_trips(trips).select(*_BUCKET_KEYS)
    hot_dropoffs, other_dropoffs = split_hot_rows(
        dropoffs, _LOCATION_COLUMNS, busy_spot_rows
    )
    time_col = F.col(EVENT_TIME)
    singletons = other_dropoffs.withColumns(
        {"size": F.lit(1), "first": time_col, "last": time_col}
    )

    spans_boundary = _event_phase("first") != _event_phase("last")
    join_keys = {name: f"cut_{name}" for name in _BUCKET_KEYS}
    partials, metrics = materialize_with_metrics(
        match_events(_bucket_dropoffs(hot_dropoffs).unionByName(singletons), fences)
        .withColumns(
            {
                key: F.when(spans_boundary, F.col(name))
                for name, key in join_keys.items()
            }
        )
        .groupBy(
            "event_id",
            *_TIME_BOUNDARIES,
            spans_boundary.alias("is_cut"),
            *join_keys.values(),
        )
        .agg(*_attendance_aggregates()),
        cut_crowds=F.count_if("is_cut"),
    )
    counts = partials.filter("NOT is_cut")
    if metrics["cut_crowds"]:
        expanded = salted_join(
            _bucket_dropoffs(hot_dropoffs, "time"), partials.filter("is_cut"), join_keys
        )
        boundary_counts = expanded.groupBy("event_id").agg(*_attendance_aggregates())
        counts = counts.unionByName(boundary_counts, allowMissingColumns=True)
    return (
        counts.unionByName(events.select("event_id"), allowMissingColumns=True)
        .groupBy("event_id")
        .agg(
            *(
                F.zeroifnull(F.sum(name)).alias(name)
                for name in ("arrival_count", "early_count")
            ),
            F.min("first_arrival").alias("first_arrival"),
        )
    )


def _bucket_dropoffs(dropoffs: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate drop-offs by location and time bucket into ``size``, ``first`` and ``last``."""
    time_columns = {
        "time": F.col(EVENT_TIME),
        EVENT_TIME: window_start(EVENT_TIME, _BUCKET_SECONDS),
    }
    return (
        dropoffs.withColumns(time_columns)
        .groupBy(*_BUCKET_KEYS, *extra_keys)
        .agg(
            F.count("*").alias("size"),
            F.min("time").alias("first"),
            F.max("time").alias("last"),
        )
    )


def _event_phase(time_col: str) -> Column:
    """Return 0 before the joined event's lead period, 1 within it, 2 during the event, 3 after."""
    return sum(
        (F.col(time_col) >= F.col(boundary)).cast("int")
        for boundary in _TIME_BOUNDARIES
    )


def _attendance_aggregates() -> list[Column]:
    """Build the attendance aggregates for buckets that span none of the event's time boundaries."""
    phase = _event_phase("first")
    return [
        F.sum(F.when(phase == 2, F.col("size"))).alias("arrival_count"),
        F.sum(F.when(phase == 1, F.col("size"))).alias("early_count"),
        F.min(F.when(phase == 2, F.col("first"))).alias("first_arrival"),
    ]


def find_event_conflicts(events: DataFrame) -> DataFrame:
    """Return the pairs of events whose periods and rings both overlap.

    This is a self-join on space-time boxes. The ``host`` side has each event's boxes at its own
    level; the ``guest`` side also has them at every coarser level in use. A pair is kept only in
    the box containing the minimum corner of its intersection, so its rings are compared once.
    """
    bbox = {
        side: F.least(F.greatest(value, F.lit(-360.0)), F.lit(360.0))
        for side, value in ring_bounding_box(F.col("ring"))._asdict().items()
    }
    extent = (
        F.greatest(bbox["east"] - bbox["west"], bbox["north"] - bbox["south"])
        / _CELL_DEGREES
    )
    level = _grid_level(
        F.greatest(_period_in_slots() / _MAX_SLOTS, extent / _MAX_CELLS_ACROSS)
    )
    event_bounds, metrics = materialize_with_metrics(
        _distinct_valid_events(events).withColumns({**bbox, "own_level": level}),
        levels=F.collect_set("own_level"),
    )
    indexed = _explode_to_boxes(
        event_bounds.withColumn("level", F.col("own_level")), "host"
    )
    by_level = event_bounds.withColumn(
        "level", F.explode(F.lit(list(metrics["levels"]) or [0]))
    )
    probes = _explode_to_boxes(by_level.filter("level >= own_level"), "guest")

    def combine_sides(func: Callable, name: str) -> Column:
        return func(f"guest_{name}", f"host_{name}")

    west, south, start = (
        combine_sides(F.greatest, name) for name in ("west", "south", "starts_at")
    )
    east, north, end = (
        combine_sides(F.least, name) for name in ("east", "north", "ends_at")
    )
    level = F.col("host_level")
    join_condition = (
        F.expr("guest_own_level < host_own_level OR guest_event_id < host_event_id")
        & (start < end)
        & (west <= east)
        & (south <= north)
        & (_cell_index(west, level) == F.col("host_x"))
        & (_cell_index(south, level) == F.col("host_y"))
        & (_time_slot_key(start, level) == F.col("host_slot"))
    )
    join_keys = {f"guest_{axis}": f"host_{axis}" for axis in ("slot", "x", "y")}
    return (
        salted_join(
            probes, indexed, join_keys, join_condition, rows_per_part=_EVENTS_PER_SALT
        )
        .filter(rings_overlap(F.col("guest_ring"), F.col("host_ring")))
        .select(
            combine_sides(F.least, "event_id").alias("event_a"),
            combine_sides(F.greatest, "event_id").alias("event_b"),
            start.alias("overlap_start"),
            end.alias("overlap_end"),
        )
    )


def _distinct_valid_events(events: DataFrame) -> DataFrame:
    columns = ["event_id", "starts_at", "ends_at", "ring"]
    return filter_valid_events(events).select(*columns).dropDuplicates(["event_id"])


def _explode_to_boxes(events: DataFrame, prefix: str) -> DataFrame:
    level = F.col("level")
    slots = F.sequence(
        _time_slot_key("starts_at", level),
        _time_slot_key("ends_at", level),
        F.lit(_LEVEL_COUNT),
    )
    west, south, east, north = (_cell_index(F.col(side), level) for side in Box._fields)
    exploded = (
        events.withColumn("slot", F.explode(slots))
        .withColumn("x", F.explode(F.sequence(west, east)))
        .withColumn("y", F.explode(F.sequence(south, north)))
    )
    return exploded.toDF(*(f"{prefix}_{name}" for name in exploded.columns))


def _period_in_slots() -> Column:
    return (F.unix_seconds("ends_at") - F.unix_seconds("starts_at")) / _SLOT_SECONDS


def _grid_level(min_scale: Column) -> Column:
    """Return the finest level whose boxes are at least ``min_scale`` times the level 0 width."""
    return F.ceil(F.log(float(_LEVEL_STEP), F.greatest(min_scale, F.lit(1.0)))).cast(
        "int"
    )


def _time_slot_key(time_col: Column | str, level: Column) -> Column:
    """Encode a level and a timestamp's slot at that level as a single join key."""
    return (
        window_index(time_col, _SLOT_SECONDS * _LEVEL_STEP**level) * _LEVEL_COUNT
        + level
    )


def _cell_index(degrees: Column, level: Column) -> Column:
    return F.floor(degrees / (_CELL_DEGREES * _LEVEL_STEP**level))
