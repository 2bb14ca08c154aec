"""Batch spike detection: alerts, trip origins, surge durations and threshold tuning."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.clock import MINUTE, window_index, window_start
from tripflow.functions.geometry import grid_cell, is_valid
from tripflow.functions.trips import EVENT_TIME, dropoff_point, pickup_point
from tripflow.operators.records import filter_timed_trips
from tripflow.operators.settings import expand_parameter_grid, fill_missing_combinations
from tripflow.operators.spikes import (
    DOUBLING_RULE,
    PAIR_COLUMNS,
    SpikeRule,
    alert_message,
    with_previous_count,
)
from tripflow.operators.zones import arrival_counts, index_zones, zone_arrivals


def zone_window_pairs(trips: DataFrame, zones: DataFrame, width: int) -> DataFrame:
    """Pair each zone's arrival count per window with the previous window's (0 after a gap)."""
    counts = arrival_counts(trips, zones, width, "current_count")
    return with_previous_count(counts, ["zone_id"], width).select(
        "zone_id", *PAIR_COLUMNS
    )


def zone_alerts(
    trips: DataFrame, zones: DataFrame, rule: SpikeRule = DOUBLING_RULE
) -> DataFrame:
    """Return each zone's spikes with an alert message, using the zone ID if the label is null."""
    spikes = zone_window_pairs(trips, zones, rule.width).filter(rule.fires())
    message = alert_message(F.coalesce("zone_label", F.col("zone_id").cast("string")))
    return spikes.join(zones, "zone_id").select(*spikes.columns, message)


def cell_spikes(
    trips: DataFrame,
    fences: DataFrame,
    cells_per_degree: int,
    rule: SpikeRule = DOUBLING_RULE,
) -> DataFrame:
    """Detect spikes per grid cell and count each spike's drop-offs outside all geofences."""
    point = dropoff_point()
    cell_keys = ["cell_x", "cell_y"]
    dropoffs = filter_timed_trips(trips).filter(is_valid(point))
    start = window_start(EVENT_TIME, rule.width).alias("window_start")
    counts = (
        index_zones(fences)
        .lowest(dropoffs, point, "zone_id", "fence_id")
        .groupBy(*grid_cell(point, cells_per_degree), start)
        .agg(
            F.count("*").alias("current_count"),
            F.count_if(F.isnull("fence_id")).alias("unfenced_count"),
        )
    )
    return (
        with_previous_count(counts, cell_keys, rule.width)
        .filter(rule.fires())
        .select(
            *cell_keys,
            "window_start",
            "previous_count",
            "current_count",
            "unfenced_count"
        )
    )


def sweep_thresholds(
    trips: DataFrame,
    zones: DataFrame,
    window_minutes: Sequence[int],
    factor_percents: Sequence[int],
    min_counts: Sequence[int],
) -> DataFrame:
    """Count the alerts and distinct alerting zones for each parameter combination.

    Trips are joined to zones and counted only once, using the GCD of the window widths.
    """
    width_grid = {"window_minutes": window_minutes}
    rule_grid = {"factor_percent": factor_percents, "min_count": min_counts}
    width = F.col("window_minutes") * MINUTE
    series_keys = ["zone_id", "window_minutes"]
    base_counts = arrival_counts(trips, zones, math.gcd(*window_minutes) * MINUTE)
    counts = (
        expand_parameter_grid(base_counts.repartition("zone_id"), width_grid)
        .groupBy(
            *series_keys, window_start("window_start", width).alias("window_start")
        )
        .agg(F.sum("arrival_count").alias("current_count"))
    )
    pairs = with_previous_count(counts, series_keys, width)
    totals = (
        expand_parameter_grid(
            pairs.filter(F.col("current_count") >= min(min_counts)), rule_grid
        )
        .filter("current_count >= min_count")
        .filter("100 * current_count >= factor_percent * previous_count")
        .groupBy(*width_grid, *rule_grid)
        .agg(
            F.count("*").alias("alert_count"),
            F.count_distinct("zone_id").alias("zone_count"),
        )
    )
    return fill_missing_combinations(totals, width_grid | rule_grid)


def top_spike_origins(
    trips: DataFrame,
    zones: DataFrame,
    origins: DataFrame,
    top_n: int = 3,
    rule: SpikeRule = DOUBLING_RULE,
) -> DataFrame:
    """For each spike in ``zones``, return the ``top_n`` zones in ``origins`` by pickup count."""
    start = window_start(EVENT_TIME, rule.width).alias("window_start")
    origin_counts = (
        index_zones(origins)
        .lowest(
            zone_arrivals(trips, zones), pickup_point(), "zone_id", "origin_zone_id"
        )
        .groupBy("zone_id", start, "origin_zone_id")
        .agg(F.count("*").alias("origin_count"))
    )
    sort_key = F.struct(-F.col("origin_count"), "origin_zone_id", "origin_count")
    ranked = F.sort_array(
        F.collect_list(F.when(F.isnotnull("origin_zone_id"), sort_key))
    )
    windows = origin_counts.groupBy("zone_id", "window_start").agg(
        F.sum("origin_count").alias("current_count"),
        F.slice(ranked, 1, top_n).alias("origins"),
    )
    return (
        with_previous_count(windows, ["zone_id"], rule.width)
        .filter(rule.fires())
        .select("*", F.posexplode("origins").alias("position", "origin"))
        .select(
            "zone_id",
            "window_start",
            (F.col("position") + 1).alias("origin_rank"),
            "origin.origin_zone_id",
            "origin.origin_count",
            "current_count",
        )
    )


def surge_durations(
    window_pairs: DataFrame, rule: SpikeRule = DOUBLING_RULE
) -> DataFrame:
    """Extend each spike into a surge of consecutive windows at or above that spike's threshold.

    Makes a single pass over each run of consecutive windows that meet ``min_count``. A spike
    within a surge has a threshold at least ``factor`` times as high, so few are open at once.
    """
    window_idx = window_index("window_start", rule.width)
    run_id = window_idx - F.row_number().over(
        Window.partitionBy("zone_id").orderBy("window_start")
    )
    threshold = (
        rule.threshold(F.col("previous_count")).cast("double").alias("threshold")
    )
    runs = (
        window_pairs.filter(F.col("current_count") >= rule.min_count)
        .withColumn("run", run_id)
        .groupBy("zone_id", "run")
        .agg(
            F.sort_array(F.collect_list(F.struct(*PAIR_COLUMNS, threshold))).alias(
                "windows"
            )
        )
    )
    empty_surges = F.array().cast(
        "array<struct<window_start: timestamp, baseline_count: bigint, surge_end: timestamp,"
        " peak_count: bigint, arrival_count: bigint, threshold: double>>"
    )
    surges = F.aggregate(
        "windows",
        F.struct(empty_surges.alias("open"), empty_surges.alias("ended")),
        _update_surge_state,
        lambda state: F.concat(state.ended, state.open),
    )
    return runs.select("zone_id", F.inline(surges)).drop("threshold")


def _update_surge_state(state: Column, window: Column) -> Column:
    count = window.current_count
    candidate = F.struct(
        window.window_start.alias("window_start"),
        window.previous_count.alias("baseline_count"),
        window.window_start.alias("surge_end"),
        F.lit(0).alias("peak_count"),
        F.lit(0).alias("arrival_count"),
        window.threshold.alias("threshold"),
    )

    def extend_surge(surge: Column) -> Column:
        return (
            surge.withField("surge_end", window.window_end)
            .withField("peak_count", F.greatest(surge.peak_count, count))
            .withField("arrival_count", surge.arrival_count + count)
        )

    active = F.filter(
        F.concat(state.open, F.array(candidate)), lambda surge: count >= surge.threshold
    )
    newly_ended = F.filter(state.open, lambda surge: count < surge.threshold)
    ended = F.when(
        F.size(newly_ended) > 0, F.concat(state.ended, newly_ended)
    ).otherwise(state.ended)
    return F.struct(
        F.transform(active, extend_surge).alias("open"), ended.alias("ended")
    )
