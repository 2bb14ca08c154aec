"""Learn building geofences from observed drop-off locations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.geometry import (
    METRES_PER_DEGREE_X,
    METRES_PER_DEGREE_Y,
    Box,
    Point,
    is_usable_ring,
    ring_area_m2,
    ring_bounding_box,
    ring_to_wkt,
    squared_distance_m2,
)
from tripflow.functions.trips import dropoff_point
from tripflow.operators.geofence import FenceIndex
from tripflow.operators.records import filter_fleet_trips
from tripflow.storage.workspace import materialize

_STEP_M = 4.0
_PATCH_STEPS = 3
# The south-west, south-east, north-east and north-west corners, as signs of (x, y).
_CORNERS = ((-1, -1), (1, -1), (1, 1), (-1, 1))


def learn_outlines(
    trips: DataFrame,
    zones: DataFrame,
    buffer_m: float = 50,
    trim_fraction: float = 0.02,
    min_lift: float = 3,
) -> DataFrame:
    """Return each usable zone's ``stop_count``, original ``drawn_ring`` and learned ``ring``.

    A drop-off within ``buffer_m`` of one or more zones' bounding boxes counts as a stop for the one
    with the nearest centre. Background density is estimated from an outer band of the same width.
    ``excess_count`` is the number of stops above that background, in grid patches whose density
    significantly exceeds ``min_lift`` times the background. The learned outline is an octagon that
    trims at least ``trim_fraction`` of the excess from each side. A zone with no excess keeps its
    original outline, regardless of traffic volume.
    """
    valid_zones = zones.filter(is_usable_ring(F.col("ring"))).select("zone_id", "ring")
    east, north = F.col("east"), F.col("north")
    axes = {"x": east, "y": north, "rising": east + north, "falling": east - north}
    histogram = _stop_histogram(trips, valid_zones, buffer_m)
    extents = (
        _with_excess(
            histogram.join(
                _background_density(trips, valid_zones, buffer_m), "zone_id"
            ),
            min_lift,
        )
        .groupBy("zone_id")
        .agg(
            F.sum("count").alias("stop_count"),
            F.sum("excess").alias("excess_count"),
            *(
                _trimmed_extent(axis, trim_fraction).alias(name)
                for name, axis in axes.items()
            ),
        )
    )
    is_redrawn = F.zeroifnull("excess_count") > 0
    learned_ring = F.when(is_redrawn, _octagon(ring_bounding_box(F.col("ring")).centre))
    return valid_zones.join(extents, "zone_id", "left").select(
        "zone_id",
        F.zeroifnull("stop_count").alias("stop_count"),
        F.zeroifnull("excess_count").alias("excess_count"),
        is_redrawn.alias("is_redrawn"),
        F.col("ring").alias("drawn_ring"),
        F.coalesce(learned_ring, "ring").alias("ring"),
    )


def compare_outlines(trips: DataFrame, outlines: DataFrame) -> DataFrame:
    """Return the learned outlines as WKT, with drawn and learned areas and drop-off counts.

    ``trips`` should be a holdout set. ``density_gain`` is the increase in drop-offs per 1,000
    square metres, so an outline does not score higher just for being larger.
    """
    outlines = materialize(outlines)
    stacked_rings = outlines.selectExpr(
        "zone_id", "stack(2, false, drawn_ring, true, ring) AS (is_learned, ring)"
    )
    counts = (
        FenceIndex.build(stacked_rings)
        .match(filter_fleet_trips(trips), dropoff_point())
        .groupBy("zone_id")
        .agg(
            F.count_if(~F.col("is_learned")).alias("drawn_count"),
            F.count_if("is_learned").alias("learned_count"),
        )
    )
    geometry_columns = {
        "drawn_area_m2": ring_area_m2(F.col("drawn_ring")),
        "learned_area_m2": ring_area_m2(F.col("ring")),
        "outline_wkt": ring_to_wkt(F.col("ring")),
    }
    with_counts = outlines.join(counts, "zone_id", "left").fillna(0)
    old_density, new_density = (
        F.try_divide(f"{prefix}_count", f"{prefix}_area_m2")
        for prefix in ("drawn", "learned")
    )
    comparison = with_counts.withColumns(geometry_columns).drop("drawn_ring", "ring")
    return comparison.withColumn(
        "density_gain", 1000 * (F.zeroifnull(new_density) - F.zeroifnull(old_density))
    )


def _background_density(
    trips: DataFrame, zones: DataFrame, buffer_m: float
) -> DataFrame:
    """Estimate drop-offs per grid cell, one to two buffer widths from each zone's bounding box."""
    inner, outer = (
        ring_bounding_box(F.col("ring")).widened(factor * buffer_m) for factor in (1, 2)
    )
    cell_count = (ring_area_m2(outer.ring) - ring_area_m2(inner.ring)) / _STEP_M**2
    bands = zones.withColumns(
        {**inner._asdict(), "squares": cell_count, "ring": outer.ring}
    )
    in_band = ~Box(*map(F.col, Box._fields)).holds(dropoff_point())
    return (
        FenceIndex.build(bands)
        .match(filter_fleet_trips(trips), dropoff_point())
        .groupBy("zone_id")
        # Add-one smoothing prevents a few stops from looking dense when the band is empty.
        .agg(
            F.try_divide(F.count_if(in_band) + 1, F.max("squares")).alias("background")
        )
    )


def _with_excess(histogram: DataFrame, min_lift: float) -> DataFrame:
    """Add ``excess``: a grid cell's count above the background in dense patches, otherwise 0."""
    patch_keys = (F.floor(F.col(axis) / _PATCH_STEPS) for axis in ("east", "north"))
    patch_total = F.sum("count").over(Window.partitionBy("zone_id", *patch_keys))
    threshold = min_lift * _PATCH_STEPS**2 * F.col("background")
    # Allow three standard deviations of Poisson noise, plus a margin for small counts.
    is_dense = patch_total >= threshold + 3 * F.sqrt(threshold) + 3
    excess = F.round(F.col("count") - F.col("background")).try_cast("long")
    return histogram.withColumn(
        "excess", F.greatest(F.when(is_dense, excess), F.lit(0))
    )


def _stop_histogram(trips: DataFrame, zones: DataFrame, buffer_m: float) -> DataFrame:
    """Count stops per zone and grid cell, in steps ``east`` and ``north`` of the zone's centre."""
    box = ring_bounding_box(F.col("ring"))
    point = dropoff_point()
    with_centres = zones.withColumns(
        {"centre_x": box.centre.x, "centre_y": box.centre.y}
    )
    index = FenceIndex.build(
        with_centres.withColumn("ring", box.widened(buffer_m).ring)
    )
    centre = Point(F.col("centre_x"), F.col("centre_y"))
    distance = squared_distance_m2(point, centre)
    candidates = index.match(filter_fleet_trips(trips), point).select(
        *point,
        F.col("zone_id").alias("own_id"),
        distance.alias("own_distance"),
        F.rint((point.x - centre.x) * METRES_PER_DEGREE_X / _STEP_M).alias("east"),
        F.rint((point.y - centre.y) * METRES_PER_DEGREE_Y / _STEP_M).alias("north"),
    )
    own_distance = F.col("own_distance")
    wins_tie = F.col("zone_id") < F.col("own_id")
    is_nearer = F.when(wins_tie, distance <= own_distance).otherwise(
        distance < own_distance
    )
    stops = index.unmatched(candidates, point, where=is_nearer)
    return stops.groupBy(F.col("own_id").alias("zone_id"), "east", "north").count()


def _trimmed_extent(position: Column, trim_fraction: float) -> Column:
    """Return an aggregate expression for the trimmed bounds of excess stops along one axis.

    Background traffic is spread thinly across the whole buffer, so the bounds are also clipped to
    one interquartile range beyond the quartiles.
    """
    probabilities = [trim_fraction, 0.25, 0.75, 1 - trim_fraction]
    quantiles = F.percentile(position, probabilities, F.col("excess"))
    lower, q1, q3, upper = (quantiles[i] for i in range(len(probabilities)))
    return F.array(F.greatest(lower, 2 * q1 - q3), F.least(upper, 2 * q3 - q1))


def _octagon(centre: Point) -> Column:
    """Build an octagon by padding the ``x`` and ``y`` extents one step and cutting the corners."""
    bounds = {
        (axis, sign): F.col(axis)[int(sign > 0)] + sign
        for axis in ("x", "y")
        for sign in (-1, 1)
    }
    # Limit cuts to less than half the shorter side so the polygon cannot self-intersect.
    max_cut = 0.45 * F.least(
        *(bounds[axis, 1] - bounds[axis, -1] for axis in ("x", "y"))
    )
    vertices = []
    for sign_x, sign_y in _CORNERS:
        x, y = bounds["x", sign_x], bounds["y", sign_y]
        diagonal = F.col("rising" if sign_x == sign_y else "falling")[int(sign_x > 0)]
        cut = sign_x * (x - diagonal) + sign_y * y - 1.5
        cut = F.least(F.greatest(cut, F.lit(0.5)), max_cut)
        endpoints = [F.array(x, y - sign_y * cut), F.array(x - sign_x * cut, y)]
        vertices += endpoints if sign_x == sign_y else reversed(endpoints)
    return F.transform(
        F.array(*vertices),
        lambda vertex: F.struct(
            (centre.x + vertex[0] * (_STEP_M / METRES_PER_DEGREE_X)).alias("longitude"),
            (centre.y + vertex[1] * (_STEP_M / METRES_PER_DEGREE_Y)).alias("latitude"),
        ),
    )
