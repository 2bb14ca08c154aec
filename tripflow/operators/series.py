"""Time series reports on hourly counts from :func:`tripflow.operators.zones.arrival_counts`.

The input has one row per zone and hour, so the size of each zone's series is bounded by the time
range, regardless of trip volume.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.clock import (
    DAY,
    HOUR,
    WEEK,
    Period,
    hour_of_day,
    timestamp_literal,
    window_index,
)
from tripflow.operators.spikes import previous_window_value


def dense_series(
    counts: DataFrame, zones: DataFrame, period: Period, width: int = HOUR
) -> DataFrame:
    """Return ``arrival_count`` for every zone and window in the period, filling gaps with 0."""
    grid = zones.select(
        "zone_id", period.each_window_start(width), F.lit(0).alias("arrival_count")
    )
    return (
        grid.unionByName(counts.filter(period.holds("window_start")))
        .repartition("zone_id")
        .groupBy("zone_id", "window_start")
        .agg(F.sum("arrival_count").alias("arrival_count"))
    )


def with_rolling_24h_total(
    hourly_counts: DataFrame, zones: DataFrame, period: Period
) -> DataFrame:
    """Return :func:`dense_series` with a rolling total of each hour and the preceding 23."""
    trailing_24h = (
        Window.partitionBy("zone_id").orderBy("window_start").rowsBetween(-23, 0)
    )
    return (
        dense_series(hourly_counts, zones, period.with_history(DAY))
        .withColumn("trailing_day_count", F.sum("arrival_count").over(trailing_24h))
        .filter(period.holds("window_start"))
    )


def top_zones(hourly_counts: DataFrame, top: int) -> DataFrame:
    """Return each hour's busiest zones with their previous-hour rank, even if outside ``top``."""
    rank_window = Window.partitionBy("window_start").orderBy(
        F.desc("arrival_count"), "zone_id"
    )
    return (
        hourly_counts.withColumn("zone_rank", F.row_number().over(rank_window))
        .withColumn(
            "previous_rank", previous_window_value("zone_rank", ["zone_id"], HOUR)
        )
        .filter(F.col("zone_rank") <= top)
        .select(
            "window_start", "zone_rank", "zone_id", "arrival_count", "previous_rank"
        )
    )


def detect_seasonal_anomalies(
    hourly_counts: DataFrame,
    judged_from: datetime,
    factor: float = 2,
    min_count: int = 10,
) -> DataFrame:
    """Find counts of at least ``factor`` times the same hour's median over the prior seven days."""
    prior_week = (
        Window.partitionBy("zone_id", hour_of_day("window_start"))
        .orderBy(window_index("window_start", DAY))
        .rangeBetween(-7, -1)
    )
    # Hours with no arrivals have no row. Sort descending so that these implicit zeros come last.
    history = F.sort_array(F.collect_list("arrival_count").over(prior_week), asc=False)
    median, maximum = (
        F.coalesce(F.get("history", index), F.lit(0)) for index in (3, 0)
    )
    count = F.col("arrival_count")
    return (
        hourly_counts.withColumn("history", history)
        .filter(F.col("window_start") >= timestamp_literal(judged_from))
        .filter((count >= min_count) & (count >= median * factor))
        .select(
            *hourly_counts.columns,
            median.alias("usual_count"),
            maximum.alias("highest_count")
        )
    )


def detect_sustained_growth(
    hourly_counts: DataFrame,
    zones: DataFrame,
    period: Period,
    allowed_factor: float = 1.25,
    allowed_extra: float = 1,
    alarm_score: float = 10,
) -> DataFrame:
    """Detect growth using a cumulative sum (CUSUM) of excess over the same hour a week earlier.

    The score is floored at 0 and resets after each alarm. ``growth_start`` is the most recent
    hour that started with a score of 0.
    """
    zone_window = Window.partitionBy("zone_id").orderBy("window_start")
    baseline = F.lag("arrival_count", WEEK // HOUR).over(zone_window)
    excess = F.col("arrival_count") - allowed_factor * baseline - allowed_extra
    series = (
        dense_series(hourly_counts, zones, period.with_history(WEEK))
        .withColumn("excess", excess)
        .filter(period.holds("window_start"))
        .groupBy("zone_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("window_start", "excess"))).alias(
                "hours"
            )
        )
    )

    def update_state(state: Column, hour: Column) -> Column:
        growth_start = F.when(state.score == 0, hour.window_start).otherwise(
            state.since
        )
        score = F.greatest(state.score + hour.excess, F.lit(0.0))
        alarm = F.struct(
            hour.window_start.alias("window_start"),
            growth_start.alias("growth_start"),
            score.alias("score"),
        )
        alarm_state = _cusum_state(
            F.lit(0.0), growth_start, F.concat(state.alarms, F.array(alarm))
        )
        normal_state = _cusum_state(score, growth_start, state.alarms)
        return F.when(score >= alarm_score, alarm_state).otherwise(normal_state)

    no_alarms = F.array().cast(
        "array<struct<window_start: timestamp, growth_start: timestamp, score: double>>"
    )
    initial = _cusum_state(F.lit(0.0), timestamp_literal(period.start), no_alarms)
    return series.select(
        "zone_id", F.inline(F.aggregate("hours", initial, update_state).alarms)
    )


def _cusum_state(score: Column, growth_start: Column, alarms: Column) -> Column:
    return F.struct(
        score.alias("score"), growth_start.alias("since"), alarms.alias("alarms")
    )
