"""Correct stored counts to account for late-arriving trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.clock import HOUR, is_on_days, utc_date
from tripflow.functions.trips import EVENT_TIME, dropoff_point
from tripflow.operators.geofence import FenceIndex
from tripflow.operators.lateness import (
    delivery_clocks,
    delivery_counts,
    is_window_closed,
)
from tripflow.operators.records import parse_dropoff_times, filter_timed_trips
from tripflow.operators.skew import join_lookup
from tripflow.sources.feed import TIME_FIELD_COUNT, split_lines
from tripflow.storage.dated_table import DatePartitionedTable

_HOURLY_SCHEMA = (
    "window_start timestamp, published_count bigint, late_count bigint, corrected_count bigint,"
    " last_late_delivery_no int, dropoff_date date"
)
_DAILY_SCHEMA = (
    "zone_id bigint, arrival_count bigint, count_before bigint, day_rebuilt boolean,"
    " dropoff_date date"
)


class RecordedFeed:
    """Archived feed lines, evaluated as the hourly stream would with a watermark of ``delay``."""

    def __init__(self, lines: DataFrame, width: int = HOUR, delay: int = HOUR) -> None:
        parsed_lines = parse_dropoff_times(
            split_lines(lines, TIME_FIELD_COUNT), keep=lines.columns
        )
        counts = delivery_counts(parsed_lines, width)
        clocks = delivery_clocks(counts)
        self.late_lines = (
            join_lookup(parsed_lines, clocks, ["delivery_no"], row_bytes=48)
            .filter(is_window_closed(EVENT_TIME, "clock_before", width, delay))
            .select(*lines.columns, utc_date(EVENT_TIME).alias("dropoff_date"))
        )
        is_late = is_window_closed("window_start", "clock_before", width, delay)
        row_count = F.col("row_count")
        self.closed_hours = (
            counts.join(clocks, "delivery_no")
            .filter(is_window_closed("window_start", "final_clock", width, delay))
            .groupBy("window_start")
            .agg(
                F.sum(F.when(is_late, 0).otherwise(row_count)).alias("published_count"),
                F.sum(F.when(is_late, row_count).otherwise(0)).alias("late_count"),
                F.sum(row_count).alias("corrected_count"),
                F.max(F.when(is_late, F.col("delivery_no"))).alias(
                    "last_late_delivery_no"
                ),
            )
            .withColumn("dropoff_date", utc_date("window_start"))
        )


def published_hours(spark: SparkSession, folder: str) -> DatePartitionedTable:
    """Return the table of hourly counts in ``folder``."""
    return DatePartitionedTable(spark, folder, _HOURLY_SCHEMA)


def store_published_hours(hours: DatePartitionedTable, feed: RecordedFeed) -> None:
    """Write the hourly counts as the stream published them, excluding late lines."""
    published_columns = {
        "late_count": F.lit(0).cast("long"),
        "corrected_count": F.col("published_count"),
        "last_late_delivery_no": F.lit(None).cast("int"),
    }
    hours.replace_dates(
        feed.closed_hours.filter("published_count > 0").withColumns(published_columns)
    )


def reconcile_late_lines(
    hours: DatePartitionedTable, feed: RecordedFeed, late_dir: str
) -> None:
    """Save the lines dropped as late and upsert the corrected hourly counts. Idempotent."""
    DatePartitionedTable(hours.spark, late_dir, feed.late_lines.schema).replace_dates(
        feed.late_lines
    )
    hours.upsert(feed.closed_hours.filter("late_count > 0"), ["window_start"])


def daily_zone_counts(spark: SparkSession, folder: str) -> DatePartitionedTable:
    """Return the table of arrival counts per zone and date in ``folder``."""
    return DatePartitionedTable(spark, folder, _DAILY_SCHEMA)


def store_daily_zone_counts(
    counts: DatePartitionedTable, records: DataFrame, zones: FenceIndex
) -> None:
    """Write the arrival counts per zone and date."""
    counts.replace_dates(
        _count_daily_arrivals(_with_dropoff_date(records), zones, late_delivery_no=None)
    )


def backfill_daily_zone_counts(
    counts: DatePartitionedTable,
    records: DataFrame,
    zones: FenceIndex,
    delivery_no: int,
) -> None:
    """Recompute only the date partitions in which a late delivery has an arrival.

    Counts are rebuilt from all records, not from the stored counts, so the backfill is idempotent.
    """
    trips = _with_dropoff_date(records)
    late_arrivals = zones.match(
        trips.filter(F.col("delivery_no") == delivery_no), dropoff_point()
    )
    affected_trips = trips.filter(is_on_days(EVENT_TIME, counts.days_of(late_arrivals)))
    counts.replace_dates(_count_daily_arrivals(affected_trips, zones, delivery_no))


def _with_dropoff_date(trips: DataFrame) -> DataFrame:
    return filter_timed_trips(trips).withColumn("dropoff_date", utc_date(EVENT_TIME))


def _count_daily_arrivals(
    trips: DataFrame, zones: FenceIndex, late_delivery_no: int | None
) -> DataFrame:
    return (
        zones.match(trips, dropoff_point())
        .groupBy("zone_id", "dropoff_date")
        .agg(
            F.count("*").alias("arrival_count"),
            F.count_if(~F.col("delivery_no").eqNullSafe(late_delivery_no)).alias(
                "count_before"
            ),
        )
        .withColumn("day_rebuilt", F.lit(late_delivery_no is not None))
        .hint("rebalance", "dropoff_date")
    )
