"""Streaming jobs that read raw CSV files from an input directory.

Each job blocks until its trigger policy (``pace``) stops it. Window widths and watermark delays
are in seconds, and ``time_zone`` is the time zone of the feed's timestamps. A job with a durable
sink returns the sink's full contents when it stops, and resumes from its checkpoint with
exactly-once semantics.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripflow.functions.clock import HOUR, MINUTE
from tripflow.operators.records import (
    parse_dropoffs,
    filter_fleet_trips,
    parse_dropoff_times,
    parse_records,
)
from tripflow.operators.sites import (
    ends_at_any_site,
    site_alerts,
    site_arrivals,
    site_trend,
)
from tripflow.operators.spikes import (
    DOUBLING_RULE,
    SpikeRule,
    closed_window_pairs,
    running_window_pairs,
)
from tripflow.operators.windows import (
    Watermark,
    watermarked_window_count,
    flatten_window,
    sort_by_window,
    time_window,
    window_count,
)
from tripflow.session import session_settings
from tripflow.sources.feed import (
    POINT_FIELD_COUNT,
    TIME_FIELD_COUNT,
    split_lines,
    read_feed_stream,
    read_feed_lines_stream,
)
from tripflow.sources.sites import OFFICES, Site
from tripflow.sources.tables import SCHEMAS
from tripflow.streaming import sinks
from tripflow.streaming.runner import (
    STATELESS,
    UNBOUNDED_STATE,
    TriggerPolicy,
    Polling,
    Run,
)
from tripflow.streaming.sinks import BatchCallback

EVERY_TEN_SECONDS = Polling(every=10)
EVERY_TEN_MINUTES = Polling(every=10 * MINUTE)
# Timeout for the three jobs that only display counts; all others run until they are stopped.
POLLING_TIMEOUT_SECONDS = 10 * MINUTE

# How far the watermark lags the latest drop-off, for the hourly and ten-minute windows.
HOURLY_WATERMARK_DELAY = HOUR
TREND_WATERMARK_DELAY = 4 * HOUR
TREND_WINDOW_SECONDS = 10 * MINUTE

# Read a column's maximum from Parquet statistics, which only the DataSource V2 reader supports.
_AGGREGATE_PUSHDOWN_CONF = {
    "spark.sql.parquet.aggregatePushdown": True,
    "spark.sql.sources.useV1SourceList": "",
}


def ingest_feed(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    *,
    pace: TriggerPolicy = EVERY_TEN_SECONDS,
    time_zone: str = "UTC",
) -> DataFrame:
    """Parse fleet records into typed trips and append them to Parquet as input for the zone jobs.

    Each micro-batch is one delivery, numbered from 1, and trip IDs increase across batches. A batch
    is committed atomically and only once, so reprocessing it does not change any IDs.
    """
    trip_sink = sinks.BatchDirectorySink(output_dir, SCHEMAS["taxi_trips"])

    def assign_ids_and_write(batch_df: DataFrame, batch_id: int) -> None:
        session = batch_df.sparkSession
        with session_settings(session, _AGGREGATE_PUSHDOWN_CONF):
            previous_batches = (
                trip_sink.read_batch(session, previous_id)
                for previous_id in reversed(range(batch_id))
            )
            next_ids = (
                trips.agg(F.max("trip_id") + 1).first()[0] for trips in previous_batches
            )
            first_id = next(filter(None, next_ids), 0)
        trips_with_ids = batch_df.select(
            (first_id + F.monotonically_increasing_id()).alias("trip_id"),
            F.lit(batch_id + 1).alias("delivery_no"),
            F.current_timestamp().alias("received_at"),
            "*",
        )
        trip_sink(trips_with_ids, batch_id)

    trips = filter_fleet_trips(
        parse_records(read_feed_stream(spark, input_dir), time_zone=time_zone)
    )
    sinks.write_to_tables(
        trips, assign_ids_and_write, Run(pace, checkpoint_dir, STATELESS)
    )
    return trip_sink.read(spark).drop("batch_id")


def publish_trip_counts(
    spark: SparkSession,
    input_dir: str,
    on_batch: BatchCallback = sinks.print_rows,
    *,
    checkpoint_dir: str | None = None,
    pace: TriggerPolicy = replace(EVERY_TEN_SECONDS, timeout=POLLING_TIMEOUT_SECONDS),
    width: int = HOUR,
    delay: int = HOURLY_WATERMARK_DELAY,
    time_zone: str = "UTC",
) -> StreamingQuery:
    """Count trips per drop-off hour and emit each window to ``on_batch`` once, when it closes."""
    counts = _count_trips_with_watermark(spark, input_dir, width, delay, time_zone)
    return sinks.write_to_callback(
        counts, "append", on_batch, Run(pace, checkpoint_dir)
    )


def write_trip_counts_csv(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    *,
    pace: TriggerPolicy = EVERY_TEN_SECONDS,
    width: int = HOUR,
    delay: int = HOURLY_WATERMARK_DELAY,
    time_zone: str = "UTC",
) -> DataFrame:
    """Append each closed hourly window's trip count as a headerless ``start,end,count`` CSV row."""
    counts = _count_trips_with_watermark(spark, input_dir, width, delay, time_zone)
    return sinks.write_to_dir(counts, output_dir, Run(pace, checkpoint_dir), "csv")


def write_trip_counts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    *,
    run_no: int = 0,
    pace: TriggerPolicy = EVERY_TEN_SECONDS,
    width: int = HOUR,
    delay: int = HOURLY_WATERMARK_DELAY,
    time_zone: str = "UTC",
) -> DataFrame:
    """Append each closed hourly window's trip count to Parquet, tagged with ``run_no``."""
    counts = _count_trips_with_watermark(spark, input_dir, width, delay, time_zone)
    counts_with_run_no = counts.withColumn("emitted_in", F.lit(run_no))
    return sinks.write_to_dir(counts_with_run_no, output_dir, Run(pace, checkpoint_dir))


def write_distinct_trip_counts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    *,
    pace: TriggerPolicy = EVERY_TEN_SECONDS,
    width: int = HOUR,
    delay: int = HOURLY_WATERMARK_DELAY,
    time_zone: str = "UTC",
) -> DataFrame:
    """Append each closed hourly window's count of distinct lines to Parquet.

    A line's digest stays in state only while its window is open. Deduplication uses an aggregation
    which, unlike ``dropDuplicates``, combines heavily duplicated lines before the shuffle.
    """
    raw_records = split_lines(
        read_feed_lines_stream(spark, input_dir), TIME_FIELD_COUNT
    )
    watermark = Watermark(delay, width)
    lines = watermark.on(
        parse_dropoff_times(raw_records, time_zone, keep=["line_text"])
    )
    digest = F.unhex(F.sha2("line_text", 256)).alias("digest")
    distinct_lines = lines.groupBy(time_window(width), digest).count()
    counts = flatten_window(
        distinct_lines.groupBy("window").agg(F.count("*").alias("event_count"))
    )
    return sinks.write_to_dir(
        watermark.off(counts), output_dir, Run(pace, checkpoint_dir, UNBOUNDED_STATE)
    )


def show_site_arrivals(
    spark: SparkSession,
    input_dir: str,
    *,
    also: BatchCallback | None = None,
    max_rows: int = 100,
    checkpoint_dir: str | None = None,
    pace: TriggerPolicy = replace(EVERY_TEN_MINUTES, timeout=POLLING_TIMEOUT_SECONDS),
    sites: Sequence[Site] = OFFICES,
    width: int = HOUR,
    time_zone: str = "UTC",
) -> StreamingQuery:
    """Print all hourly counts of trips to any of ``sites`` after each batch, including late data."""
    arrivals = _read_dropoff_stream(spark, input_dir, time_zone).filter(
        ends_at_any_site(sites)
    )
    counts = sort_by_window(flatten_window(window_count(arrivals, width)))
    return sinks.write_to_console(counts, max_rows, Run(pace, checkpoint_dir), also)


def write_site_arrivals(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    *,
    pace: TriggerPolicy = EVERY_TEN_MINUTES,
    sites: Sequence[Site] = OFFICES,
    width: int = HOUR,
    delay: int = HOURLY_WATERMARK_DELAY,
    time_zone: str = "UTC",
) -> DataFrame:
    """Append each closed hourly window's count of trips to any of ``sites`` to Parquet.

    Only those trips advance the watermark.
    """
    arrivals = _read_dropoff_stream(spark, input_dir, time_zone).filter(
        ends_at_any_site(sites)
    )
    counts = watermarked_window_count(arrivals, width, delay)
    return sinks.write_to_dir(counts, output_dir, Run(pace, checkpoint_dir))


def show_site_trend(
    spark: SparkSession,
    input_dir: str,
    *,
    also: BatchCallback | None = None,
    max_rows: int = 100_000,
    checkpoint_dir: str | None = None,
    pace: TriggerPolicy = replace(EVERY_TEN_MINUTES, timeout=POLLING_TIMEOUT_SECONDS),
    sites: Sequence[Site] = OFFICES,
    width: int = TREND_WINDOW_SECONDS,
    time_zone: str = "UTC",
) -> StreamingQuery:
    """Print each site's full series of ten-minute counts after each batch, including late data."""
    trend = sort_by_window(
        site_trend(_read_dropoff_stream(spark, input_dir, time_zone), sites, width)
    )
    return sinks.write_to_console(trend, max_rows, Run(pace, checkpoint_dir), also)


def publish_site_trend_updates(
    spark: SparkSession,
    input_dir: str,
    on_batch: BatchCallback = sinks.print_rows,
    *,
    checkpoint_dir: str | None = None,
    pace: TriggerPolicy = EVERY_TEN_MINUTES,
    sites: Sequence[Site] = OFFICES,
    width: int = TREND_WINDOW_SECONDS,
    delay: int = TREND_WATERMARK_DELAY,
    time_zone: str = "UTC",
) -> StreamingQuery:
    """Emit per-site totals to ``on_batch`` for only the open windows that each batch updates."""
    trend = _compute_trend_with_watermark(
        _read_dropoff_stream(spark, input_dir, time_zone), sites, width, delay
    )
    return sinks.write_to_callback(trend, "update", on_batch, Run(pace, checkpoint_dir))


def write_site_trend_table(
    spark: SparkSession,
    input_dir: str,
    table: str,
    checkpoint_dir: str,
    *,
    table_dir: str | None = None,
    pace: TriggerPolicy = EVERY_TEN_MINUTES,
    sites: Sequence[Site] = OFFICES,
    width: int = TREND_WINDOW_SECONDS,
    delay: int = TREND_WATERMARK_DELAY,
    time_zone: str = "UTC",
) -> DataFrame:
    """Append per-site counts for each closed ten-minute window to a named table stored as CSV."""
    trend = _compute_trend_with_watermark(
        _read_dropoff_stream(spark, input_dir, time_zone), sites, width, delay
    )
    return sinks.write_to_table(
        trend, table, Run(pace, checkpoint_dir), "csv", table_dir
    )


def show_site_alerts(
    spark: SparkSession,
    input_dir: str,
    *,
    also: BatchCallback | None = None,
    checkpoint_dir: str | None = None,
    pace: TriggerPolicy = EVERY_TEN_MINUTES,
    sites: Sequence[Site] = OFFICES,
    rule: SpikeRule = DOUBLING_RULE,
    time_zone: str = "UTC",
) -> StreamingQuery:
    """After each batch, print the alerts computed over all input so far.

    Alerts are emitted without waiting for windows to close, so a late trip can add or retract one.
    """
    arrivals = site_arrivals(_read_dropoff_stream(spark, input_dir, time_zone), sites)
    alerts = site_alerts(
        running_window_pairs(arrivals, ["zone"], rule.width), sites, rule
    )
    on_batch = (
        sinks.print_messages
        if also is None
        else sinks.fan_out(sinks.print_messages, also)
    )
    sorted_alerts = alerts.orderBy("window_start", "zone")
    return sinks.write_to_callback(
        sorted_alerts, "complete", on_batch, Run(pace, checkpoint_dir)
    )


def log_site_alerts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    *,
    pace: TriggerPolicy = EVERY_TEN_MINUTES,
    sites: Sequence[Site] = OFFICES,
    rule: SpikeRule = DOUBLING_RULE,
    delay: int = TREND_WATERMARK_DELAY,
    time_zone: str = "UTC",
) -> DataFrame:
    """Append each alert message to a text file sink once, when its window closes."""
    watermark = Watermark(delay, rule.width)
    trips = watermark.on(_read_dropoff_stream(spark, input_dir, time_zone))
    window_pairs = closed_window_pairs(
        site_arrivals(trips, sites), ["zone"], rule.width
    )
    messages = site_alerts(watermark.off(window_pairs), sites, rule).select("message")
    return sinks.write_to_dir(messages, output_dir, Run(pace, checkpoint_dir), "text")


def _count_trips_with_watermark(
    spark: SparkSession, input_dir: str, width: int, delay: int, time_zone: str
) -> DataFrame:
    dropoffs = parse_dropoff_times(
        read_feed_stream(spark, input_dir, TIME_FIELD_COUNT), time_zone
    )
    return watermarked_window_count(dropoffs, width, delay)


def _compute_trend_with_watermark(
    trips: DataFrame, sites: Sequence[Site], width: int, delay: int
) -> DataFrame:
    watermark = Watermark(delay, width)
    return watermark.off(site_trend(watermark.on(trips), sites, width))


def _read_dropoff_stream(
    spark: SparkSession, input_dir: str, time_zone: str
) -> DataFrame:
    return parse_dropoffs(
        read_feed_stream(spark, input_dir, POINT_FIELD_COUNT), time_zone
    )
