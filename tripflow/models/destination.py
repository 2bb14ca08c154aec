"""Predict a trip's most likely destination zones at pickup time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.clock import hour_of_day
from tripflow.functions.geometry import grid_cell
from tripflow.functions.trips import pickup_point
from tripflow.operators.skew import join_lookup

_CELLS_PER_DEGREE = 64
_HOURS_PER_DAY_PART = 4
CONTEXT_COLUMNS = ("cell_x", "cell_y", "day_part")
# Sum probabilities as fixed-point integers in this unit, so summation order cannot affect ties.
_PROBABILITY_UNIT = 1e-15


def with_pickup_context(trips: DataFrame) -> DataFrame:
    """Add the model's only features: the pickup grid cell and the time-of-day bucket."""
    day_part = F.floor(hour_of_day("pickup_datetime") / _HOURS_PER_DAY_PART).alias(
        "day_part"
    )
    return trips.select("*", *grid_cell(pickup_point(), _CELLS_PER_DEGREE), day_part)


def predict_destinations(
    training_trips: DataFrame,
    trips: DataFrame,
    zones: DataFrame,
    top: int,
    prior_trips: float = 20,
) -> DataFrame:
    """Add a ``likeliest`` array of the ``top`` distinct zones to ``trips``, most probable first.

    ``training_trips`` holds the context columns and the ``actual_zone_id`` label. Frequencies in
    the exact context are smoothed by backing off to all hours, the wider area, and all trips. Each
    broader context is a prior worth ``prior_trips`` trips, so sparse cells rely on it more heavily.
    """
    observed_df = (
        training_trips.groupBy(
            *CONTEXT_COLUMNS, F.col("actual_zone_id").alias("zone_id")
        )
        .count()
        .select(F.explode(_backoff_contexts()).alias("view"), "zone_id", "count")
    )
    zero_counts_df = zones.select(
        _backoff_context(3).alias("view"), "zone_id", F.lit(0).alias("count")
    )
    context_counts_df = (
        observed_df.unionByName(zero_counts_df)
        .groupBy("view", "zone_id")
        .agg(F.sum("count").alias("count"))
        .groupBy("view")
        .agg(
            F.sum("count").alias("total"),
            F.collect_list(F.struct("zone_id", "count")).alias("zones"),
        )
    )

    backoff_window = Window.partitionBy(*CONTEXT_COLUMNS).orderBy("view.width")
    preceding_window = backoff_window.rowsBetween(Window.unboundedPreceding, -1)
    smoothed_total = F.col("total") + prior_trips
    backoff_weight = F.exp(
        F.zeroifnull(F.sum(F.log(prior_trips / smoothed_total)).over(preceding_window))
    )
    probability = F.sum(F.ceil(F.col("count") * F.col("weight") / _PROBABILITY_UNIT))
    ranked_zones = F.sort_array(F.collect_list(F.struct(-F.col("chance"), "zone_id")))
    predictions_df = (
        trips.select(*CONTEXT_COLUMNS)
        .distinct()
        .withColumn("view", F.explode(_backoff_contexts()))
        .join(context_counts_df, "view")
        .withColumn("weight", backoff_weight / smoothed_total)
        .select(*CONTEXT_COLUMNS, "weight", F.inline("zones"))
        .groupBy(*CONTEXT_COLUMNS, "zone_id")
        .agg(probability.alias("chance"))
        .groupBy(*CONTEXT_COLUMNS)
        .agg(F.slice(ranked_zones.zone_id, 1, top).alias("likeliest"))
    )
    return join_lookup(trips, predictions_df, CONTEXT_COLUMNS, row_bytes=96 + 8 * top)


def _backoff_contexts() -> Column:
    """Return an array of backoff contexts, from most specific to most general."""
    x, y, day_part = map(F.col, CONTEXT_COLUMNS)
    coarse_cell = (F.shiftright(x, 2), F.shiftright(y, 2))
    return F.array(
        _backoff_context(0, x, y, day_part),
        _backoff_context(1, x, y),
        _backoff_context(2, *coarse_cell),
        _backoff_context(3),
    )


def _backoff_context(width: int, *features: Column) -> Column:
    feature_array = F.array(*features).cast("array<bigint>")
    return F.struct(F.lit(width).alias("width"), feature_array.alias("facts"))
