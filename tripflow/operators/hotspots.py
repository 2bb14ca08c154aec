"""Detect spatial and spatio-temporal drop-off hotspots."""

import math
import sys
from itertools import pairwise

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.clock import HOUR, Period, window_index
from tripflow.functions.geometry import (
    Box,
    encode_cell_id,
    decode_cell_id,
    grid_cell,
    is_valid,
)
from tripflow.functions.trips import EVENT_TIME, dropoff_point
from tripflow.operators.records import filter_fleet_trips
from tripflow.storage.workspace import materialize, materialize_with_metrics

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Clusters are merged within squares of 2**n cells a side, for each n in turn, up to the globe.
_SQUARE_BITS = (6, 12, 24)
_FORWARD_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def hotspot_scores(
    trips: DataFrame, area: Box, period: Period, cells_per_degree: int, top: int
) -> DataFrame:
    """Return the ``top`` Getis-Ord scores in the cube of an area's cells and a period's hours.

    A score is the number of standard errors by which a cell's 3 x 3 x 3 neighbourhood exceeds a
    uniform distribution (Ord and Getis, 1995). The area's sides must align with cell boundaries.
    """
    west, south, east, north = (round(side * cells_per_degree) for side in area)
    axes = {
        "hour": period.window_numbers(HOUR),
        "cell_x": range(west, east),
        "cell_y": range(south, north),
    }
    in_range = {
        axis: F.col(axis).between(cells[0], cells[-1]) for axis, cells in axes.items()
    }
    point = dropoff_point()
    counts, sums = materialize_with_metrics(
        filter_fleet_trips(trips)
        .filter(period.holds(EVENT_TIME) & is_valid(point))
        .select(
            window_index(EVENT_TIME, HOUR).alias("hour"),
            *grid_cell(point, cells_per_degree),
        )
        .filter(in_range["cell_x"] & in_range["cell_y"])
        .groupBy(*axes)
        .count(),
        plain=F.zeroifnull(F.sum("count")),
        squared=F.zeroifnull(F.sum(F.col("count") ** 2)),
    )
    cube_size = math.prod(map(len, axes.values()))
    mean = sums["plain"] / cube_size
    stddev = math.sqrt(max(sums["squared"] / cube_size - mean**2, 0))

    neighbours = F.col("neighbours")
    standard_error = stddev * F.sqrt(
        neighbours * (cube_size - neighbours) / max(cube_size - 1, 1)
    )
    score = F.try_divide(
        F.col("neighbourhood_count") - mean * neighbours, standard_error
    )
    sort_order = [F.desc("score"), *axes]
    scored = (
        _aggregate_neighbourhoods(counts, axes)
        .withColumn("score", score)
        .filter("score IS NOT NULL")
    )
    top_cells = scored.orderBy(*sort_order).limit(top)
    return top_cells.select(
        F.row_number().over(Window.orderBy(*sort_order)).alias("hotspot_rank"),
        "cell_x",
        "cell_y",
        F.timestamp_seconds(F.col("hour") * HOUR).alias("window_start"),
        "neighbourhood_count",
        "score",
    )


def _aggregate_neighbourhoods(counts: DataFrame, axes: dict[str, range]) -> DataFrame:
    """Return every cell of the cube with its number of ``neighbours`` and their total count."""
    # Explode each count to its neighbours, and union a zero-filled cube to include empty cells.
    cube = counts.sparkSession.range(1).select(F.lit(0).alias("count"))
    exploded = counts
    neighbours = F.lit(1).cast("long")
    for axis, cells in axes.items():
        index = F.col(axis)
        first = F.lit(cells[0])
        last = F.lit(cells[-1])
        low = F.greatest(index - 1, first)
        high = F.least(index + 1, last)
        cube = cube.withColumn(axis, F.explode(F.sequence(first, last)))
        exploded = exploded.withColumn(axis, F.explode(F.sequence(low, high)))
        neighbours *= high - low + 1
    total = F.sum("count").alias("neighbourhood_count")
    return (
        exploded.unionByName(cube)
        .groupBy(*axes)
        .agg(total)
        .withColumn("neighbours", neighbours)
    )


def cluster_dense_cells(
    trips: DataFrame,
    cells_per_degree: int,
    min_count: int = 3,
    share_denominator: int = 10_000,
) -> DataFrame:
    """Return the dense cells, each labelled with its cluster of adjacent dense cells.

    A dense cell has at least ``min_count`` drop-offs and ``1 / share_denominator`` of the total, so
    a cluster has at most ``share_denominator`` cells. Its south-westernmost cell identifies it.
    """
    point = dropoff_point()
    counts, metrics = materialize_with_metrics(
        filter_fleet_trips(trips)
        .filter(is_valid(point))
        .groupBy(*grid_cell(point, cells_per_degree))
        .agg(F.count("*").alias("dropoff_count")),
        total=F.zeroifnull(F.sum("dropoff_count")),
    )
    count = F.col("dropoff_count")
    dense_cells = counts.filter(
        (count >= min_count) & (count * share_denominator >= metrics["total"])
    )
    cluster_window = Window.partitionBy("cluster")
    return label_clusters(dense_cells).select(
        *dense_cells.columns,
        *decode_cell_id(F.col("cluster"), "cluster"),
        F.count("*").over(cluster_window).alias("cluster_cells"),
        F.sum(count).over(cluster_window).alias("cluster_dropoffs"),
    )


def label_clusters(cells: DataFrame) -> DataFrame:
    """Add ``cluster``: the minimum cell ID in each component connected by sides or corners.

    Divide and conquer takes a fixed number of steps for paths of any length. Cells are merged
    within small squares first; larger squares then process only the edges across those boundaries.
    """
    x, y = F.col("cell_x"), F.col("cell_y")
    neighbour_coords = F.array(
        *(
            F.struct((x + dx).alias("to_x"), (y + dy).alias("to_y"))
            for dx, dy in _FORWARD_NEIGHBOUR_OFFSETS
        )
    )

    def square_key(cell_x: Column, cell_y: Column, bits: int) -> Column:
        return F.struct(
            *(F.shiftright(axis + 2**23, bits) for axis in (cell_x, cell_y))
        )

    labelled = cells.withColumn("cluster", encode_cell_id(x, y))
    for previous_bits, bits in pairwise((0, *_SQUARE_BITS)):
        to_x, to_y = F.col("to_x"), F.col("to_y")
        neighbours = labelled.select(
            x.alias("to_x"), y.alias("to_y"), F.col("cluster").alias("other")
        )
        merged_labels = (
            labelled.select("*", F.inline(neighbour_coords))
            .filter(square_key(x, y, bits) == square_key(to_x, to_y, bits))
            .filter(
                square_key(x, y, previous_bits) != square_key(to_x, to_y, previous_bits)
            )
            .join(neighbours, ["to_x", "to_y"])
            .select(square_key(x, y, bits).alias("square"), "cluster", "other")
            .groupBy("square")
            .applyInArrow(_merge_clusters, "cluster bigint, joined bigint")
        )
        labelled = materialize(
            labelled.join(merged_labels, "cluster", "left").select(
                *cells.columns, F.coalesce("joined", "cluster").alias("cluster")
            )
        )
    return labelled


def _merge_clusters(contacts: pa.Table) -> pa.Table:
    """Run union-find on one square's edges, mapping each cluster to its lowest connected ID."""
    parent: dict[int, int] = {}

    def find_root(cluster: int) -> int:
        while parent.setdefault(cluster, cluster) != cluster:
            parent[cluster] = parent[parent[cluster]]
            cluster = parent[cluster]
        return cluster

    for edge in zip(contacts["cluster"].to_pylist(), contacts["other"].to_pylist()):
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return pa.table({"cluster": list(parent), "joined": list(map(find_root, parent))})
