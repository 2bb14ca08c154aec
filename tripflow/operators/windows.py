"""Event-time window aggregations for batch and streaming DataFrames."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.clock import DAY, format_interval, add_seconds
from tripflow.functions.trips import EVENT_TIME

_MIN_TIME_OFFSET = 2_100 * 365 * DAY


@dataclass(frozen=True)
class Watermark:
    """An event-time watermark that trails the latest drop-off by ``delay`` seconds.

    Late rows for a closed window are dropped. Spark's watermark starts at the Unix epoch and would
    drop pre-1970 rows even in the first batch. To avoid this, :meth:`on` shifts event times forward
    by over two thousand years and :meth:`off` shifts them back. The offset is a multiple of
    ``period`` seconds, so all windows must repeat with that period to stay aligned.
    """

    delay: int
    period: int

    def on(self, df: DataFrame) -> DataFrame:
        """Shift drop-off times forward and apply the watermark."""
        shifted = df.withColumn(EVENT_TIME, add_seconds(EVENT_TIME, self._lead))
        return shifted.withWatermark(EVENT_TIME, format_interval(self.delay))

    def off(self, df: DataFrame) -> DataFrame:
        """Subtract the offset applied by :meth:`on` from every timestamp column."""
        timestamp_columns = (name for name, dtype in df.dtypes if dtype == "timestamp")
        return df.withColumns(
            {name: add_seconds(name, -self._lead) for name in timestamp_columns}
        )

    @property
    def _lead(self) -> int:
        return (_MIN_TIME_OFFSET // self.period + 1) * self.period


def time_window(width: int, slide: int | None = None, time: str = EVENT_TIME) -> Column:
    """Return a tumbling ``window`` column, or a sliding one if ``slide`` (in seconds) is given.

    ``time`` may also be a finer window column, so that a stream's closed windows can be rolled up.
    """
    return F.window(time, format_interval(width), format_interval(slide or width))


def window_count(
    df: DataFrame,
    width: int,
    keys: Sequence[str] = (),
    name: str = "event_count",
    slide: int | None = None,
) -> DataFrame:
    """Count rows per ``keys`` and ``window``, including duplicates but not null event times."""
    return df.groupBy(*keys, time_window(width, slide)).agg(F.count("*").alias(name))


def watermarked_window_count(df: DataFrame, width: int, delay: int) -> DataFrame:
    """Return ``event_count`` per flattened window, using a watermark of ``delay`` seconds."""
    watermark = Watermark(delay, width)
    return watermark.off(flatten_window(window_count(watermark.on(df), width)))


def window_conditional_counts(
    df: DataFrame, width: int, conditions: Mapping[str, Column]
) -> DataFrame:
    """Count the rows matching each condition per non-empty ``window`` (0 if none match)."""
    counts = (
        F.count_if(condition).alias(name) for name, condition in conditions.items()
    )
    return df.groupBy(time_window(width)).agg(*counts)


def flatten_window(df: DataFrame) -> DataFrame:
    """Replace the ``window`` struct with ``window_start`` and ``window_end`` columns."""
    window_idx = df.columns.index("window")
    bounds = [
        F.col(f"window.{bound}").alias(f"window_{bound}") for bound in ("start", "end")
    ]
    return df.select(*df.columns[:window_idx], *bounds, *df.columns[window_idx + 1 :])


def sort_by_window(df: DataFrame) -> DataFrame:
    """Sort flattened windows by start time. Streaming queries require complete output mode."""
    return df.orderBy("window_start")
