"""Detect spikes by comparing each window's arrival count with the previous window's."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.clock import MINUTE, add_seconds, utc_text
from tripflow.functions.trips import EVENT_TIME
from tripflow.operators.windows import time_window, window_count

PAIR_COLUMNS = ("window_start", "window_end", "previous_count", "current_count")


@dataclass(frozen=True)
class SpikeRule:
    """Spike thresholds for windows of ``width`` seconds.

    A spike has at least ``min_count`` arrivals and at least ``factor`` times the previous count.
    """

    width: int = 10 * MINUTE
    factor: float = 2
    min_count: int = 10

    def threshold(self, previous_count: Column) -> Column:
        """Return the minimum count that qualifies as a spike after ``previous_count`` arrivals."""
        return F.greatest(previous_count * self.factor, F.lit(self.min_count))

    def fires(self) -> Column:
        """Return whether ``current_count`` is a spike relative to ``previous_count``."""
        return F.col("current_count") >= self.threshold(F.col("previous_count"))


DOUBLING_RULE = SpikeRule()


def alert_message(label: Column) -> Column:
    """Format the alert ``message`` for a spike at the location named by ``label``."""
    return F.format_string(
        "The number of arrivals to %s has doubled from %d to %d at %s",
        label,
        "previous_count",
        "current_count",
        utc_text("window_end"),
    ).alias("message")


def previous_window_value(
    value_col: str, keys: Sequence[str], width: Column | int
) -> Column:
    """Return ``value_col`` from the preceding window for the same keys, or null after a gap."""
    window_spec = Window.partitionBy(*keys).orderBy("window_start")
    is_adjacent = F.lag("window_start").over(window_spec) == add_seconds(
        "window_start", -width
    )
    return F.when(is_adjacent, F.lag(value_col).over(window_spec))


def with_previous_count(
    counts: DataFrame, keys: Sequence[str], width: Column | int
) -> DataFrame:
    """Add ``window_end`` and ``previous_count`` to a batch of ``current_count`` per window.

    Each series has one row per window, so its size is bounded by the time range, not trip volume.
    """
    previous_count = F.coalesce(
        previous_window_value("current_count", keys, width), F.lit(0)
    )
    return counts.withColumns(
        {
            "window_end": add_seconds("window_start", width),
            "previous_count": previous_count,
        }
    )


def running_window_pairs(
    arrivals: DataFrame, keys: Sequence[str], width: int
) -> DataFrame:
    """Return current and previous window counts for a stream in complete output mode.

    Streams do not support ``lag``, so arrivals are grouped into sliding windows of twice the width
    and each half is counted separately. Gaps produce a count of 0 without special handling.
    """
    return _count_half_windows(
        arrivals, keys, width, EVENT_TIME, F.col(EVENT_TIME), F.lit(1)
    )


def closed_window_pairs(
    arrivals: DataFrame, keys: Sequence[str], width: int
) -> DataFrame:
    """Compute :func:`running_window_pairs` for a watermarked stream in append output mode.

    Windows are aggregated before they are paired. Otherwise a trip too late for its own window
    would still increment the next window's ``previous_count``.
    """
    counts = window_count(arrivals, width, keys)
    return _count_half_windows(
        counts, keys, width, "window", F.col("window.start"), F.col("event_count")
    )


def _count_half_windows(
    df: DataFrame,
    keys: Sequence[str],
    width: int,
    time_col: str,
    timestamp: Column,
    weight: Column,
) -> DataFrame:
    weighted = df.withColumns({"second": F.unix_seconds(timestamp), "weight": weight})
    sliding_window = time_window(2 * width, width, time_col).alias("span")
    windowed = weighted.select(*keys, "second", "weight", sliding_window)
    midpoint = add_seconds("span.start", width)
    is_current = F.col("second") >= F.unix_seconds(midpoint)
    counts = windowed.groupBy(*keys, "span").agg(
        F.sum(F.when(is_current, 0).otherwise(F.col("weight"))).alias("previous_count"),
        F.sum(F.when(is_current, F.col("weight")).otherwise(0)).alias("current_count"),
    )
    return (
        counts.filter("current_count > 0")
        .withColumns({"window_start": midpoint, "window_end": F.col("span.end")})
        .select(*keys, *PAIR_COLUMNS)
    )
