"""Aggregates, quantiles and sketches over entire trip tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.clock import hour_of_day, utc_date
from tripflow.functions.geometry import encode_cell_id, grid_cell, is_valid
from tripflow.functions.trips import (
    EVENT_TIME,
    dropoff_point,
    duration_seconds,
    fleet_counts,
    pickup_point,
)
from tripflow.operators.records import filter_fleet_trips, filter_routed_trips
from tripflow.operators.zones import index_zones
from tripflow.storage.workspace import materialize_with_metrics

_MAX_DOLLARS = 1e9


def compute_median_bounds(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return each group's ``row_count`` and the ``lower`` and ``upper`` median of non-null values.

    Medians are exact but computed from a histogram, so only distinct values need to be sorted.
    """
    count_exprs = [F.count("*").alias("rows"), F.count(value_col).alias("values")]
    histogram = df.groupBy(*keys, value_col).agg(*count_exprs)
    running_window = Window.partitionBy(*keys).orderBy(value_col)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    median_offset = 2 * F.sum("values").over(running_window) - F.sum("values").over(
        full_window
    )
    return (
        histogram.withColumn("past_middle", median_offset)
        .groupBy(*keys)
        .agg(
            F.sum("rows").alias("row_count"),
            F.min(F.when(F.col("past_middle") >= 0, F.col(value_col))).alias("lower"),
            F.min(F.when(F.col("past_middle") > 0, F.col(value_col))).alias("upper"),
        )
    )


def flow_matrix(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the trip count and median positive duration per origin-destination zone pair."""
    zone_index = index_zones(zones)
    zone_cols = ["pickup_zone_id", "dropoff_zone_id"]
    routed = filter_routed_trips(trips)
    for name, point in zip(zone_cols, (pickup_point(), dropoff_point())):
        routed = zone_index.lowest(routed, point, "zone_id", name).filter(
            F.isnotnull(name)
        )
    durations = routed.withColumn(
        "seconds", F.when(duration_seconds() > 0, duration_seconds())
    )
    return compute_median_bounds(durations, zone_cols, "seconds").select(
        *zone_cols,
        F.col("row_count").alias("trip_count"),
        ((F.col("lower") + F.col("upper")) / 2).alias("median_seconds"),
    )


def heatmap_tiles(trips: DataFrame, zoom_levels: Sequence[int]) -> DataFrame:
    """Count each fleet's drop-offs per tile, on grids of ``2 ** zoom_level`` tiles per degree.

    Trips are aggregated once at the highest zoom level, then rolled up to the lower levels.
    """
    max_zoom = max(zoom_levels)
    point = dropoff_point()
    tiles = (
        filter_fleet_trips(trips)
        .filter(is_valid(point))
        .groupBy(*grid_cell(point, 2**max_zoom, "tile"))
        .agg(*fleet_counts())
    )
    axes = tiles.columns[:2]
    count_cols = tiles.columns[2:]
    coords = (
        F.expr(f"shiftright({axis}, {max_zoom} - zoom_level)").alias(axis)
        for axis in axes
    )
    return (
        tiles.withColumn("zoom_level", F.explode(F.lit(list(zoom_levels))))
        .groupBy("zoom_level", *coords)
        .agg(*(F.sum(name).alias(name) for name in count_cols))
    )


def revenue_rollup(arrivals: DataFrame) -> DataFrame:
    """Sum arrivals, passengers and revenue by zone, date and fleet, with subtotals per level."""
    keys = ["zone_id", "dropoff_date", "taxi_type"]
    measures = {
        "arrival_count": F.lit(1),
        "passenger_total": F.coalesce("passenger_count", F.lit(0)),
        "total_cents": _to_cents(F.col("total_amount")),
        "tip_cents": _to_cents(F.col("tip_amount")),
    }
    # Pre-aggregate before the rollup to avoid replicating every trip for each grouping level.
    base_totals = (
        arrivals.withColumn("dropoff_date", utc_date(EVENT_TIME))
        .groupBy(*keys)
        .agg(*(F.sum(measure).alias(name) for name, measure in measures.items()))
    )
    detail_level = (len(keys) - F.bit_count(F.grouping_id())).alias("detail_level")
    totals = base_totals.rollup(*keys).agg(
        detail_level, *(F.sum(name).alias(name) for name in measures)
    )
    return totals.select("detail_level", *keys, *measures)


def _to_cents(dollars: Column) -> Column:
    """Convert to cents, rounding half away from zero. Null, NaN and out-of-range amounts give 0."""
    cents = dollars * 100
    truncated = cents.cast("long")
    rounded = truncated + ((cents - truncated) * 2).cast("long")
    return F.when(F.abs(dollars) <= _MAX_DOLLARS, rounded).otherwise(0)


def build_origin_sketches(arrivals: DataFrame, cells_per_degree: int) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of pick-up cells for each drop-off zone and date."""
    point = pickup_point()
    keys = ["zone_id", "dropoff_date"]
    origin = encode_cell_id(*grid_cell(point, cells_per_degree))
    return (
        arrivals.filter(is_valid(point))
        .withColumns({"dropoff_date": utc_date(EVENT_TIME), "origin": origin})
        .groupBy(*keys)
        .agg(F.hll_sketch_agg("origin", 12).alias("sketch"))
    )


def estimate_distinct_origins(sketches: DataFrame) -> DataFrame:
    """Estimate each zone's daily and overall distinct origins from sketches (about 2% error)."""
    periods = F.array(F.col("dropoff_date").cast("string"), F.lit("all"))
    return (
        sketches.withColumn("period_name", F.explode(periods))
        .groupBy("zone_id", "period_name")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("origin_estimate"))
    )


def duration_quantiles(
    arrivals: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Compute approximate quantiles of positive trip durations per zone and hour of day."""
    probabilities = [pct / 100 for pct in percentiles]
    summaries = (
        arrivals.withColumn("seconds", duration_seconds())
        .filter("seconds > 0")
        .groupBy("zone_id", hour_of_day(EVENT_TIME).alias("hour_of_day"))
        .agg(
            F.count("*").alias("trip_count"),
            F.percentile_approx("seconds", probabilities, round(1 / rank_error)).alias(
                "quantiles"
            ),
        )
    )
    quantile_cols = {
        f"p{pct}_seconds": F.col("quantiles")[i] for i, pct in enumerate(percentiles)
    }
    return summaries.withColumns(quantile_cols).drop("quantiles")


def find_frequent_routes(
    trips: DataFrame, cells_per_degree: int, one_in: int
) -> DataFrame:
    """Find cell-to-cell routes that each account for at least ``1 / one_in`` of the trips.

    The grid bounds the number of routes, so each task's partial aggregate stays small and the
    counts are exact.
    """
    route = [
        *grid_cell(pickup_point(), cells_per_degree, "from"),
        *grid_cell(dropoff_point(), cells_per_degree, "to"),
    ]
    counts = (
        filter_routed_trips(trips)
        .groupBy(*route)
        .agg(F.count("*").alias("trip_estimate"))
    )
    counts, metrics = materialize_with_metrics(counts, total=F.sum("trip_estimate"))
    return counts.filter(F.col("trip_estimate") * one_in >= (metrics["total"] or 0))


def zone_dropoff_counts(trips: DataFrame, zones: DataFrame, name: str) -> DataFrame:
    """Count fleet drop-offs per zone, including zones with none, without shuffling trip rows."""
    matches = index_zones(zones).match(filter_fleet_trips(trips), dropoff_point())
    counts = matches.groupBy("zone_id").agg(F.count("*").alias(name))
    return zones.select("zone_id").join(counts, "zone_id", "left").fillna(0)
