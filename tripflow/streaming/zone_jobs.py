"""Streaming jobs that monitor every zone in a catalogue using a stream of typed trips.

``trips`` is any stream of trip records and ``zones`` comes from
:func:`tripflow.operators.zones.index_zones`. Every fleet trip advances the watermark, regardless of
drop-off location, so an idle zone does not delay output. Arrivals are pre-aggregated per window
before any step keyed by zone alone, so busy zones do not skew those steps.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.clock import HOUR, add_seconds
from tripflow.functions.trips import EVENT_TIME, dropoff_point
from tripflow.operators.geofence import FenceIndex
from tripflow.operators.records import filter_timed_trips
from tripflow.operators.spikes import DOUBLING_RULE, SpikeRule, closed_window_pairs
from tripflow.operators.windows import (
    Watermark,
    flatten_window,
    time_window,
    window_count,
)
from tripflow.streaming import sinks
from tripflow.streaming.feed_jobs import (
    EVERY_TEN_MINUTES,
    HOURLY_WATERMARK_DELAY,
    TREND_WATERMARK_DELAY,
    TREND_WINDOW_SECONDS,
)
from tripflow.streaming.runner import PER_ZONE_STATE, TriggerPolicy, Run


def write_zone_alerts(
    trips: DataFrame,
    zones: FenceIndex,
    output_dir: str,
    checkpoint_dir: str,
    *,
    run_no: int = 0,
    pace: TriggerPolicy = EVERY_TEN_MINUTES,
    rule: SpikeRule = DOUBLING_RULE,
    delay: int = TREND_WATERMARK_DELAY,
) -> DataFrame:
    """Append per-zone spike alerts to a Parquet directory exactly once, when their window closes."""
    watermark = Watermark(delay, rule.width)
    window_pairs = closed_window_pairs(
        _match_arrivals(trips, zones, watermark), ["zone_id"], rule.width
    )
    alerts = (
        watermark.off(window_pairs)
        .filter(rule.fires())
        .withColumn("emitted_in", F.lit(run_no))
    )
    return sinks.write_to_dir(
        alerts, output_dir, Run(pace, checkpoint_dir, PER_ZONE_STATE)
    )


def write_zone_silences(
    trips: DataFrame,
    zones: FenceIndex,
    output_dir: str,
    checkpoint_dir: str,
    *,
    run_no: int = 0,
    pace: TriggerPolicy = EVERY_TEN_MINUTES,
    width: int = TREND_WINDOW_SECONDS,
    quiet_windows: int = 6,
    delay: int = HOURLY_WATERMARK_DELAY,
) -> DataFrame:
    """Append an alert when a window with arrivals is followed by ``quiet_windows`` empty windows.

    Inactivity is detected as a sliding window whose last arrival falls in its first sub-window. The
    watermark closes the sliding window, so the alert needs no timer or further trip to the zone.
    """
    watermark = Watermark(delay, width)
    last_arrivals = (
        _match_arrivals(trips, zones, watermark)
        .groupBy("zone_id", time_window(width))
        .agg(F.max(EVENT_TIME).alias("last_arrival"))
    )
    sliding_window = time_window((quiet_windows + 1) * width, width, "window")
    alerts = (
        last_arrivals.groupBy("zone_id", sliding_window)
        .agg(F.max("last_arrival").alias("last_arrival"))
        .withColumn("silent_from", add_seconds("window.start", width))
        .filter("last_arrival < silent_from")
        .select(
            "zone_id", "silent_from", "last_arrival", F.lit(run_no).alias("emitted_in")
        )
    )
    return sinks.write_to_dir(
        watermark.off(alerts), output_dir, Run(pace, checkpoint_dir, PER_ZONE_STATE)
    )


def write_sliding_arrivals(
    trips: DataFrame,
    zones: FenceIndex,
    output_dir: str,
    checkpoint_dir: str,
    *,
    pace: TriggerPolicy = EVERY_TEN_MINUTES,
    width: int = HOUR,
    slide: int = TREND_WINDOW_SECONDS,
    delay: int = HOURLY_WATERMARK_DELAY,
) -> DataFrame:
    """Append per-zone arrival counts as sliding windows close (default: one hour, every ten minutes)."""
    watermark = Watermark(delay, slide)
    arrivals = _match_arrivals(trips, zones, watermark)
    counts = flatten_window(
        window_count(arrivals, width, ["zone_id"], "arrival_count", slide)
    )
    return sinks.write_to_dir(
        watermark.off(counts), output_dir, Run(pace, checkpoint_dir, PER_ZONE_STATE)
    )


def write_hourly_peaks(
    trips: DataFrame,
    zones: FenceIndex,
    output_dir: str,
    checkpoint_dir: str,
    *,
    pace: TriggerPolicy = EVERY_TEN_MINUTES,
    width: int = TREND_WINDOW_SECONDS,
    delay: int = TREND_WATERMARK_DELAY,
) -> DataFrame:
    """Roll up closed ten-minute windows into hourly totals and peaks per zone (earliest peak on ties)."""
    watermark = Watermark(delay, math.lcm(width, HOUR))
    counts = window_count(_match_arrivals(trips, zones, watermark), width, ["zone_id"])
    peak_sort_key = F.struct((-F.col("event_count")).alias("rank"), "window.start")
    peaks = (
        counts.withColumn("candidate", peak_sort_key)
        .groupBy("zone_id", time_window(HOUR, time="window"))
        .agg(
            F.sum("event_count").alias("arrival_count"),
            F.min("candidate").alias("peak"),
        )
        .select(
            "zone_id",
            F.col("window.start").alias("hour_start"),
            "arrival_count",
            (-F.col("peak.rank")).alias("peak_count"),
            F.col("peak.start").alias("peak_start"),
        )
    )
    return sinks.write_to_dir(
        watermark.off(peaks), output_dir, Run(pace, checkpoint_dir, PER_ZONE_STATE)
    )


def _match_arrivals(
    trips: DataFrame, zones: FenceIndex, watermark: Watermark
) -> DataFrame:
    return zones.match(watermark.on(filter_timed_trips(trips)), dropoff_point())
