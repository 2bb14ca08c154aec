"""Event-time arithmetic in UTC.

Days, hours and windows are half-open and aligned to the epoch. All calculations use epoch
offsets, so results do not depend on the session or system time zone.
"""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY
MICROS_PER_SECOND = 1_000_000

_WALL_CLOCK_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def timestamp_literal(dt: datetime) -> Column:
    """Return a timestamp literal for ``dt``, which must be timezone-aware."""
    if dt.tzinfo is None:
        raise ValueError(f"{dt} has no time zone")
    return F.lit(dt)


def format_interval(seconds: float) -> str:
    """Format a duration as an interval string for Spark windows, watermarks and triggers."""
    return f"{seconds} seconds"


def window_index(time: Column | str, width: Column | int) -> Column:
    """Return the number of whole ``width``-second windows between the epoch and ``time``."""
    return F.floor(F.unix_seconds(time) / width)


def window_start(time: Column | str, width: Column | int) -> Column:
    """Return the start of the ``width``-second window that contains ``time``."""
    return F.timestamp_seconds(window_index(time, width) * width)


def add_seconds(time: Column | str, seconds: Column | int) -> Column:
    """Add elapsed seconds to ``time``, regardless of daylight saving transitions."""
    return F.timestamp_micros(
        F.unix_micros(time) + F.lit(seconds).cast("long") * MICROS_PER_SECOND
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the whole seconds from ``start`` to ``end``, rounded down."""
    return F.unix_seconds(F.timestamp_micros(F.unix_micros(end) - F.unix_micros(start)))


def utc_date(time: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(window_index(time, DAY).cast("int"))


def is_on_days(time: str, epoch_days: Collection[int]) -> Column:
    """Check whether ``time`` falls on any of ``epoch_days``. Supports predicate pushdown."""

    def is_on_or_after(day: int) -> Column:
        return F.col(time) >= F.timestamp_seconds(F.lit(day * DAY))

    epoch_days = set(epoch_days)
    range_starts = sorted(day for day in epoch_days if day - 1 not in epoch_days)
    range_ends = sorted(day for day in epoch_days if day + 1 not in epoch_days)
    predicates = [
        is_on_or_after(start) & ~is_on_or_after(end + 1)
        for start, end in zip(range_starts, range_ends)
    ]
    # OR the predicates pairwise to keep the expression tree shallow, even with many date ranges.
    while len(predicates) > 1:
        predicates = [*predicates[2:], predicates[0] | predicates[1]]
    return predicates[0] if predicates else F.lit(False)


def hour_of_day(time: Column | str) -> Column:
    """Return the UTC hour of a timestamp, 0 to 23."""
    return F.pmod(window_index(time, HOUR), 24).cast("int")


def is_weekend(time: Column | str) -> Column:
    """Check whether a timestamp falls on a Saturday or Sunday in UTC."""
    return F.weekday(utc_date(time)) >= 5


def from_wall_clock(wall_clock: Column, time_zone: str = "UTC") -> Column:
    """Convert a naive local timestamp in ``time_zone`` to an instant, with second precision.

    Ambiguous times resolve to the earlier instant; nonexistent times shift forward by the DST gap.
    """
    as_utc = F.timestamp_seconds((wall_clock - F.expr(_WALL_CLOCK_EPOCH)).cast("long"))
    return as_utc if time_zone == "UTC" else F.to_utc_timestamp(as_utc, time_zone)


def utc_text(time: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    elapsed = F.unix_seconds(time) * F.expr("INTERVAL 1 SECOND")
    return (F.expr(_WALL_CLOCK_EPOCH) + elapsed).cast("string")


def format_local_time(time: Column | str, time_zone: str) -> Column:
    """Format a whole-second timestamp as ISO 8601 local time: ``2021-11-07T01:00:00.000-04:00``."""
    local_time = F.from_utc_timestamp(time, time_zone)
    offset_seconds = seconds_between(time, local_time)
    offset_minutes = F.floor(F.abs(offset_seconds) / MINUTE)
    sign = F.when(offset_seconds < 0, "-").otherwise("+")
    suffix = F.format_string(
        "%s%02d:%02d", sign, F.floor(offset_minutes / 60), offset_minutes % 60
    )
    return F.concat(
        F.translate(utc_text(local_time), " ", "T"),
        F.lit(".000"),
        F.when(offset_seconds == 0, "Z").otherwise(suffix),
    )


@dataclass(frozen=True)
class Period:
    """The half-open time interval ``[start, end)``. Both bounds must be timezone-aware."""

    start: datetime
    end: datetime

    def __post_init__(self) -> None:
        if self.end <= self.start:
            raise ValueError(
                f"a period must end after it starts: {self.start} to {self.end}"
            )

    def holds(self, time: str) -> Column:
        """Check whether ``time`` is within the period. Supports predicate pushdown."""
        return (F.col(time) >= timestamp_literal(self.start)) & (
            F.col(time) < timestamp_literal(self.end)
        )

    def with_history(self, seconds: int) -> "Period":
        """Return the period with its start moved back by ``seconds``."""
        return Period(self.start.astimezone(UTC) - timedelta(seconds=seconds), self.end)

    def window_numbers(self, width: int) -> range:
        """Return the :func:`window_index` of each window that overlaps the period."""
        return range(
            int(self.start.timestamp() // width), int(-(-self.end.timestamp() // width))
        )

    def each_window_start(self, width: int) -> Column:
        """Return a ``window_start`` column that explodes to one row per window in the period."""
        indices = self.window_numbers(width)
        start_seconds = F.sequence(
            F.lit(indices[0] * width), F.lit(indices[-1] * width), F.lit(width)
        )
        return F.explode(start_seconds.cast("array<timestamp>")).alias("window_start")
