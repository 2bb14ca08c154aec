"""Assign each drop-off to its nearest zone, with no distance limit."""

from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.geometry import (
    METRES_PER_DEGREE_X,
    METRES_PER_DEGREE_Y,
    Point,
    grid_cell,
    is_usable_ring,
    is_valid,
    distance_m,
    ring_bounding_box,
)
from tripflow.functions.trips import dropoff_point
from tripflow.operators.records import filter_fleet_trips
from tripflow.operators.skew import BROADCAST_LIMIT_BYTES, join_lookup
from tripflow.storage.workspace import materialize

# Cells per degree at each step of the search. At the coarsest, four cells cover the globe.
_GRID_RESOLUTIONS = (2**-8, 2**2, 2**5, 2**8, 2**10)
_CANDIDATE_BYTES = 64


def find_nearest_zones(
    trips: DataFrame,
    zones: DataFrame,
    tolerance_m: float = 0.001,
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Return the nearest zone by centre, and its distance, per fleet trip with a valid drop-off.

    A centre is the midpoint of a usable ring's bounding box. Distances within ``tolerance_m`` of
    the minimum are ties, broken by lowest zone ID. A trip is compared only with the few candidate
    centres that can be nearest to some point in its grid cell.
    """
    point = dropoff_point()
    cell_keys = ["cell_x", "cell_y"]
    valid_trips = filter_fleet_trips(trips).filter(is_valid(point))
    dropoffs = valid_trips.select(
        "trip_id", *point, *grid_cell(point, _GRID_RESOLUTIONS[-1])
    )
    x, y = ring_bounding_box(F.col("ring")).centre
    centres = zones.filter(is_usable_ring(F.col("ring"))).select(
        "zone_id", x.alias("x"), y.alias("y")
    )
    candidates_by_cell = (
        _find_candidate_centres(
            materialize(dropoffs.select(*cell_keys).distinct()), centres, tolerance_m
        )
        .groupBy(*cell_keys)
        .agg(
            F.sort_array(F.collect_list(F.struct(*centres.columns))).alias("candidates")
        )
    )
    row_bytes = (F.size("candidates") + 1) * _CANDIDATE_BYTES

    distances = F.transform(
        "candidates", lambda zone: distance_m(point, Point(zone.x, zone.y))
    )
    min_distance = F.col("least")
    nearest_position = F.array_position(
        F.transform("metres", lambda d: d <= min_distance + tolerance_m), True
    )
    return (
        join_lookup(dropoffs, candidates_by_cell, cell_keys, row_bytes, broadcast_limit)
        .withColumn("metres", distances)
        .withColumn("least", F.array_min("metres"))
        .select(
            "trip_id",
            F.get("candidates", (nearest_position - 1).cast("int")).zone_id.alias(
                "zone_id"
            ),
            (min_distance + 0.5).try_cast("long").alias("distance_m"),
        )
    )


def _find_candidate_centres(
    cells: DataFrame, centres: DataFrame, tolerance_m: float
) -> DataFrame:
    """Return the centres that can be nearest in each occupied cell, pruning from coarse to fine.

    A centre is pruned when its minimum distance to the cell exceeds another centre's distance to
    the cell's farthest corner.
    """
    candidates = centres
    for axis in ("cell_x", "cell_y"):
        candidates = candidates.withColumn(axis, F.explode(F.lit([-1, 0])))
    corner = Point(
        F.col("cell_x") / _GRID_RESOLUTIONS[-1], F.col("cell_y") / _GRID_RESOLUTIONS[-1]
    )
    for coarse, fine in pairwise(_GRID_RESOLUTIONS):
        child_cells = cells.select(
            *grid_cell(corner, coarse), *grid_cell(corner, fine, "child")
        )
        half_width = 0.5 / fine
        dx = F.abs(F.col("x") - (F.col("child_x") / fine + half_width))
        dy = F.abs(F.col("y") - (F.col("child_y") / fine + half_width))
        min_distance, max_distance = (
            F.hypot(
                F.greatest(dx + offset, F.lit(0.0)) * METRES_PER_DEGREE_X,
                F.greatest(dy + offset, F.lit(0.0)) * METRES_PER_DEGREE_Y,
            )
            for offset in (-half_width, half_width)
        )
        upper_bound = F.min(max_distance).over(Window.partitionBy("child_x", "child_y"))
        candidates = (
            child_cells.distinct()
            .join(candidates, ["cell_x", "cell_y"])
            .withColumn("bound", upper_bound)
            .filter(min_distance <= F.col("bound") * (1 + 1e-9) + tolerance_m)
            .selectExpr(*centres.columns, "child_x AS cell_x", "child_y AS cell_y")
        )
    return candidates
