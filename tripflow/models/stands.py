"""Place taxi stands close to drop-offs using k-means (Lloyd's algorithm).

Most iterations run on a fixed-size histogram of the area. Only the last few scan the trips, to
compute exact positions and counts. Costs are sums of squared distances, in square metres.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tripflow.functions.geometry import (
    METRES_PER_DEGREE_X,
    METRES_PER_DEGREE_Y,
    Box,
    Point,
    squared_distance_m2,
)
from tripflow.functions.trips import dropoff_point
from tripflow.operators.records import filter_fleet_trips

_METRES_PER_DEGREE = np.array([METRES_PER_DEGREE_X, METRES_PER_DEGREE_Y])
_BINS_ACROSS_REGION = 32
_MAX_HISTOGRAM_STEPS = 300
_CONVERGENCE_TOLERANCE_M = 3
_SCHEMA = "stand_no int, longitude double, latitude double, dropoff_count bigint"


class _Histogram(NamedTuple):
    """Per-bin region index, drop-off count, mean position in metres and positional variance."""

    pieces: np.ndarray
    weights: np.ndarray
    means: np.ndarray
    variances: np.ndarray


def place_stands(
    trips: DataFrame, area: Box, columns: int, rows: int, tolerance_m: float = 24
) -> DataFrame:
    """Place ``columns * rows`` stands in ``area``, or one per distinct drop-off point if fewer.

    The cost never exceeds the baseline of splitting the area into a uniform ``columns`` by ``rows``
    grid and serving each region from its drop-off centroid. Each stand lies within ``tolerance_m``
    of the centroid of the drop-offs nearest to it.
    """
    point = dropoff_point()
    x, y = (F.coalesce(coordinate, F.lit(0.0)) for coordinate in point)
    points = (
        filter_fleet_trips(trips)
        .filter(area.holds(point))
        .select(x.alias("x"), y.alias("y"))
    )
    histogram, catchments = _build_histogram(points, area, columns, rows), []
    if len(histogram.weights):
        region_means = _weighted_means(
            histogram.pieces, histogram.weights, histogram.means
        )
        offsets = histogram.means - region_means[histogram.pieces]
        baseline_cost = histogram.weights @ (histogram.variances + (offsets**2).sum(1))
        # Exact iterations never increase the cost, so the fallback start always meets the baseline.
        for initial_stands in (
            _refine_on_histogram(histogram, region_means, columns * rows),
            region_means,
        ):
            stands = (initial_stands / _METRES_PER_DEGREE + area.centre).tolist()
            catchments = _refine_on_points(points, stands, columns * rows, tolerance_m)
            if sum(catchment.cost for _, catchment in catchments) <= baseline_cost:
                break
    records = [
        (catchment.stand_no, *stand, catchment.dropoffs)
        for stand, catchment in catchments
    ]
    return trips.sparkSession.createDataFrame(records, _SCHEMA)


def _refine_on_points(
    points: DataFrame, stands: list, target_count: int, tolerance_m: float
) -> list[tuple[tuple, Row]]:
    """Run Lloyd's algorithm on the points, splitting the costliest catchments to add stands."""
    while True:
        stands = sorted(set(map(tuple, stands)))
        catchments = _aggregate_catchments(points, stands)
        means = [(catchment.x, catchment.y) for catchment in catchments]
        splittable = sorted(
            (c for c in catchments if c.is_divisible), key=lambda c: -c.cost
        )
        new_stands = [
            (c.far_x, c.far_y) for c in splittable[: target_count - len(catchments)]
        ]
        if len(catchments) == len(stands) and not new_stands:
            shifts = np.linalg.norm(
                np.subtract(means, stands) * _METRES_PER_DEGREE, axis=1
            )
            if shifts.max() <= tolerance_m:
                return list(zip(stands, catchments))
        stands = means + new_stands


def _aggregate_catchments(
    points: DataFrame, stands: list[tuple[float, float]]
) -> list[Row]:
    """Aggregate points by nearest stand, breaking ties by stand order and omitting empty stands."""
    point = Point(F.col("x"), F.col("y"))
    costs = F.array(*(squared_distance_m2(point, Point(*stand)) for stand in stands))
    return sorted(
        points.withColumn("costs", costs)
        .withColumn("cost", F.array_min("costs"))
        .groupBy(F.array_position("costs", F.col("cost")).alias("stand_no"))
        .agg(
            F.count("*").alias("dropoffs"),
            *_centroid(),
            F.sum("cost").alias("cost"),
            F.expr("min(x) < max(x) OR min(y) < max(y)").alias("is_divisible"),
            *(F.max_by(axis, "cost").alias(f"far_{axis}") for axis in "xy"),
        )
        .collect()
    )


def _centroid() -> list[Column]:
    """Return the mean position, clamped so rounding cannot move it off a single repeated point."""
    return [
        F.least(F.greatest(F.avg(axis), F.min(axis)), F.max(axis)).alias(axis)
        for axis in "xy"
    ]


def _build_histogram(
    points: DataFrame, area: Box, columns: int, rows: int
) -> _Histogram:
    def bin_index(axis: str, low: float, high: float, region_count: int) -> Column:
        bin_count = region_count * _BINS_ACROSS_REGION
        index = F.floor((F.col(axis) - low) / (high - low) * bin_count)
        return F.least(index, F.lit(bin_count - 1)).alias(f"bin_{axis}")

    bins = [
        bin_index("x", area.west, area.east, columns),
        bin_index("y", area.south, area.north, rows),
    ]
    variance = (
        F.var_pop("x") * METRES_PER_DEGREE_X**2
        + F.var_pop("y") * METRES_PER_DEGREE_Y**2
    )
    table = points.groupBy(*bins).agg(F.count("*"), variance, *_centroid()).toArrow()
    ordered = table.sort_by([("bin_x", "ascending"), ("bin_y", "ascending")])
    bin_x, bin_y, weights, variances, *means = (
        column.to_numpy() for column in ordered.columns
    )
    region_ids = bin_x // _BINS_ACROSS_REGION * rows + bin_y // _BINS_ACROSS_REGION
    means_m = (np.column_stack(means) - area.centre) * _METRES_PER_DEGREE
    return _Histogram(
        np.unique(region_ids, return_inverse=True)[1], weights, means_m, variances
    )


def _refine_on_histogram(
    histogram: _Histogram, stands: np.ndarray, target_count: int
) -> np.ndarray:
    """Run Lloyd's algorithm on the histogram bins.

    A bin on the boundary between two stands splits its weight between them. Hard assignment would
    converge prematurely and require many more iterations over the trips.
    """
    _, weights, means, variances = histogram
    bins = np.arange(len(weights))
    bin_width = np.sqrt(6 * variances)
    for _ in range(_MAX_HISTOGRAM_STEPS):
        costs = (stands**2).sum(1) - np.einsum("bk,sk->bs", means, 2 * stands)
        nearest, min_costs = costs.argmin(1), costs.min(1)
        if len(stands) < min(target_count, len(bins)):
            costliest_bin = (weights * (min_costs + (means**2).sum(1))).argmax()
            stands = np.vstack([stands, means[costliest_bin]])
            continue
        costs[bins, nearest] = np.inf
        second_nearest = costs.argmin(1)
        separation = np.linalg.norm(stands[nearest] - stands[second_nearest], axis=1)
        relative_margin = (costs[bins, second_nearest] - min_costs) / np.maximum(
            2 * separation * bin_width, 1e-9
        )
        shared_weights = weights * np.maximum(0.5 - relative_margin, 0)
        previous = stands
        stands = _weighted_means(
            np.r_[nearest, second_nearest],
            np.r_[weights - shared_weights, shared_weights],
            np.vstack([means, means]),
        )
        if (
            stands.shape == previous.shape
            and np.abs(stands - previous).max() < _CONVERGENCE_TOLERANCE_M
        ):
            break
    return stands


def _weighted_means(
    groups: np.ndarray, weights: np.ndarray, points: np.ndarray
) -> np.ndarray:
    """Return the weighted centroid of each group with a positive total weight."""
    totals = np.bincount(groups, weights)
    sums = np.column_stack([np.bincount(groups, weights * axis) for axis in points.T])
    return sums[totals > 0] / totals[totals > 0, None]
