"""Identify spikes caused by feed outages or duplicate records rather than real traffic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.clock import add_seconds, window_start
from tripflow.functions.trips import EVENT_TIME, record_digest
from tripflow.operators.records import DROPOFF_COLUMNS, filter_timed_trips
from tripflow.operators.spikes import (
    DOUBLING_RULE,
    SpikeRule,
    previous_window_value,
    with_previous_count,
)
from tripflow.operators.zones import zone_arrivals


def with_feed_coverage(
    alerts: DataFrame, feed_files: DataFrame, rule: SpikeRule = DOUBLING_RULE
) -> DataFrame:
    """Add the number of minutes with a feed file in each alert's previous and current window.

    After an outage, normal traffic looks like a spike. ``is_suspect`` is true if the growth falls
    below the rule's factor once normalised by covered minutes, or the previous window has no files.
    """
    start = window_start("minute", rule.width).alias("window_start")
    current_coverage = feed_files.groupBy(start).agg(
        F.count("*").alias("current_minutes")
    )
    previous_coverage = current_coverage.select(
        add_seconds("window_start", rule.width).alias("window_start"),
        F.col("current_minutes").alias("previous_minutes"),
    )
    prev_minutes = F.col("previous_minutes")
    curr_minutes = F.col("current_minutes")
    is_rate_spike = (
        F.col("current_count") * prev_minutes
        >= rule.factor * F.col("previous_count") * curr_minutes
    )
    return (
        alerts.join(previous_coverage, "window_start", "left")
        .join(current_coverage, "window_start", "left")
        .fillna(0, ["previous_minutes", "current_minutes"])
        .select(
            *alerts.columns,
            prev_minutes,
            curr_minutes,
            ((prev_minutes == 0) | ~is_rate_spike).alias("is_suspect")
        )
    )


def find_spikes_changed_by_duplicates(
    trips: DataFrame, zones: DataFrame, rule: SpikeRule = DOUBLING_RULE
) -> DataFrame:
    """Return the windows whose spike status changes when redelivered records are deduplicated.

    ``effect`` is ``invented`` for a spike caused only by duplicates, and ``hidden`` for one masked
    by duplicates in the previous window.
    """
    by_record = filter_timed_trips(trips).groupBy(*record_digest(), *DROPOFF_COLUMNS)
    distinct_records = by_record.agg(F.count("*").alias("copies"))
    counts = (
        zone_arrivals(distinct_records, zones)
        .groupBy("zone_id", window_start(EVENT_TIME, rule.width).alias("window_start"))
        .agg(
            F.sum("copies").alias("current_count"),
            F.count("*").alias("current_records"),
        )
    )
    previous_records = F.zeroifnull(
        previous_window_value("current_records", ["zone_id"], rule.width)
    )
    fires_after_dedup = F.col("current_records") >= rule.threshold(
        F.col("previous_records")
    )
    return (
        with_previous_count(counts, ["zone_id"], rule.width)
        .withColumn("previous_records", previous_records)
        .filter(rule.fires() != fires_after_dedup)
        .select(
            "zone_id",
            "window_start",
            F.when(rule.fires(), "invented").otherwise("hidden").alias("effect"),
            "previous_count",
            "current_count",
            "previous_records",
            "current_records",
        )
    )
