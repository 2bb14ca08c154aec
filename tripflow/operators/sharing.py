"""Find shareable rides by matching on pick-up time and on pick-up and drop-off proximity."""

import math
import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.clock import HOUR, MICROS_PER_SECOND, window_start
from tripflow.functions.geometry import (
    METRES_PER_DEGREE_X,
    METRES_PER_DEGREE_Y,
    Point,
    distance_m,
)
from tripflow.operators.records import filter_routed_trips
from tripflow.operators.skew import ROWS_PER_SALT, salt_hot_keys, split_hot_rows
from tripflow.session import session_settings
from tripflow.storage.workspace import free, materialize, materialize_with_metrics

# Search box width along each of the five axes, as a multiple of the search radius.
_SEARCH_BOX_WIDTH = 6
_MAP_AXES = (
    "pickup_longitude",
    "pickup_latitude",
    "dropoff_longitude",
    "dropoff_latitude",
)
# Each task holds its slots' rides in a hash table, so the task count scales with the ride count.
_RIDES_PER_TASK = 50_000
# Preserve slot partitioning in materialized data and let joins on (slot, box) reuse it.
_COPARTITIONED_JOIN_CONF = {
    "spark.sql.adaptive.enabled": False,
    "spark.sql.requireAllClusterKeysForCoPartition": False,
}


def count_shareable_rides(
    trips: DataFrame,
    max_seconds: int = 300,
    max_metres: float = 300,
    width: int = HOUR,
    busy_slot_rows: int = ROWS_PER_SALT,
) -> DataFrame:
    """Count distinct rides, and those with a sharing partner, per pick-up time window.

    Partners start within ``max_seconds`` and ``max_metres`` of each other, and end within
    ``max_metres``. Rides are first bucketed into grid cells small enough that any two in a cell
    are partners, which avoids pairwise comparisons in dense areas. Only rides in singleton cells
    need a neighbour search, which stops at the first match. The grid bounds their density.

    Rides are partitioned into time slots, and those near a boundary are replicated to the adjacent
    slot. Each slot is shuffled once and processed in a single task. Hot slots, with more than
    ``busy_slot_rows`` rows, are instead repartitioned at each step by that step's keys.
    """
    radii = {
        "micros": max_seconds * MICROS_PER_SECOND,
        "pickup_longitude": max_metres / METRES_PER_DEGREE_X,
        "pickup_latitude": max_metres / METRES_PER_DEGREE_Y,
        "dropoff_longitude": max_metres / METRES_PER_DEGREE_X,
        "dropoff_latitude": max_metres / METRES_PER_DEGREE_Y,
    }
    valid_trips = filter_routed_trips(trips).filter("pickup_datetime IS NOT NULL")
    rides = valid_trips.withColumn("micros", F.unix_micros("pickup_datetime")).select(
        *radii
    )
    rides, metrics = materialize_with_metrics(rides, count=F.count("*"))
    slotted = rides.withColumn("slot", _explode_nearby_boxes("micros", radii))
    hot_rides, cold_rides = split_hot_rows(slotted, ["slot"], busy_slot_rows)
    hot_rides = materialize(hot_rides.distinct())
    with session_settings(trips.sparkSession, _COPARTITIONED_JOIN_CONF):
        num_partitions = metrics["count"] // _RIDES_PER_TASK + 1
        cold_rides = cold_rides.repartition(num_partitions, "slot").distinct()
        # Sort by search box for memory locality, which makes probing several times faster.
        cold_rides = materialize(cold_rides.sortWithinPartitions(_box_key(radii)))
        free(rides)
        cold_counts = materialize(
            _count_slot_rides(cold_rides, radii, max_metres, width, by_slot=True)
        )
    return _totals(
        cold_counts,
        _count_slot_rides(hot_rides, radii, max_metres, width, by_slot=False),
    )


def _count_slot_rides(
    rides: DataFrame,
    radii: dict[str, float],
    max_metres: float,
    width: int,
    by_slot: bool,
) -> DataFrame:
    """Count total and shareable rides. Replicas from other slots are only match candidates."""
    start = window_start(F.timestamp_micros("micros"), width).alias("window_start")
    # Size the cells so that their spatial diagonal is just under the maximum distance.
    cell_sizes = {axis: radius / math.sqrt(2.01) for axis, radius in radii.items()}
    cell_sizes["micros"] = radii["micros"]
    cell_keys = (F.floor(F.col(axis) / size) for axis, size in cell_sizes.items())
    cells = materialize(
        rides.filter(F.col("slot") == _search_box("micros", radii))
        .groupBy("slot", start, *cell_keys)
        .agg(F.count("*").alias("rides"), *(F.min(axis).alias(axis) for axis in radii))
        .select("slot", "window_start", "rides", *radii)
    )
    matched = _filter_rides_with_partner(
        cells.filter("rides = 1"), rides, radii, max_metres, by_slot
    )

    shareable = (
        F.when(F.col("rides") > 1, F.col("rides")).otherwise(0).alias("shareable_count")
    )
    return _totals(
        cells.select("window_start", F.col("rides").alias("ride_count"), shareable),
        matched.select(
            start, F.lit(0).alias("ride_count"), F.lit(1).alias("shareable_count")
        ),
    )


def _totals(left: DataFrame, right: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("ride_count", "shareable_count"))
    return left.unionByName(right).groupBy("window_start").agg(*sums)


def _search_box(axis: str, radii: dict[str, float], offset: float = 0) -> Column:
    return F.floor((F.col(axis) / radii[axis] + offset) / _SEARCH_BOX_WIDTH)


def _box_key(radii: dict[str, float]) -> Column:
    return F.xxhash64("slot", *(_search_box(axis, radii) for axis in _MAP_AXES))


def _explode_nearby_boxes(axis: str, radii: dict[str, float]) -> Column:
    return F.explode(
        F.sequence(_search_box(axis, radii, -1.001), _search_box(axis, radii, 1.001))
    )


def _filter_rides_with_partner(
    singletons: DataFrame,
    rides: DataFrame,
    radii: dict[str, float],
    max_metres: float,
    by_slot: bool,
) -> DataFrame:
    """Keep the singleton rides that have a partner in a search box within the search radius.

    With ``by_slot``, both inputs are already co-partitioned by slot and join without a shuffle.
    """
    probes = singletons
    for axis in _MAP_AXES:
        probes = probes.withColumn(f"box_{axis}", _explode_nearby_boxes(axis, radii))
    box = F.xxhash64("slot", *(f"box_{axis}" for axis in _MAP_AXES)).alias("box")
    probes = probes.select("slot", *radii, box)
    candidates = rides.select(
        *(F.col(name).alias(f"other_{name}") for name in ("slot", *radii)),
        _box_key(radii).alias("other_box"),
    )

    def is_near(endpoint: str) -> Column:
        probe_point, candidate_point = (
            Point(F.col(f"{prefix}_longitude"), F.col(f"{prefix}_latitude"))
            for prefix in (endpoint, f"other_{endpoint}")
        )
        return distance_m(probe_point, candidate_point) <= max_metres

    is_partner = (
        (F.abs(F.col("micros") - F.col("other_micros")) <= radii["micros"])
        & is_near("pickup")
        & is_near("dropoff")
        & reduce(
            operator.or_, (F.col(axis) != F.col(f"other_{axis}") for axis in radii)
        )
    )
    join_keys = {"other_box": "box", "other_slot": "slot"}
    if by_slot:
        key_conditions = [
            F.col(left) == F.col(right) for left, right in join_keys.items()
        ]
    else:
        candidates, probes, key_conditions = salt_hot_keys(
            candidates, probes, join_keys
        )
    candidates = candidates.hint("shuffle_hash" if by_slot else "merge")
    matched = probes.join(candidates, [*key_conditions, is_partner], "left_semi")
    return matched.select("slot", *radii).distinct()
