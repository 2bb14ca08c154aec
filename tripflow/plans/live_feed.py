"""Queries that replay the recorded raw feed through the streaming jobs and return their output."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.fields import parse_field
from tripflow.operators.ordering import with_row_number
from tripflow.session import session_settings
from tripflow.sources.layouts import FLEETS, RECORD_COLUMNS, get_fleet_column_name
from tripflow.sources.sites import OFFICES
from tripflow.sources.tables import read_lines, read_table, watch_table
from tripflow.storage.files import read_dir_or_empty
from tripflow.streaming import feed_jobs
from tripflow.streaming.clock_guard import write_guarded_trip_counts
from tripflow.streaming.console import recorded_console
from tripflow.streaming.fleet_counts import write_fleet_counts
from tripflow.streaming.replay import Replay
from tripflow.streaming.runner import BacklogTrigger, Polling
from tripflow.streaming.sinks import BatchDirectorySink

_WINDOW_SCHEMA = "window_start timestamp, window_end timestamp"
_COUNTS_SCHEMA = f"{_WINDOW_SCHEMA}, event_count bigint"
_TREND_SCHEMA = ", ".join(
    [_WINDOW_SCHEMA, *(f"{site.name}_count bigint" for site in OFFICES)]
)
_ALERTS_SCHEMA = f"zone string, {_WINDOW_SCHEMA}, previous_count bigint, current_count bigint, message string"


def csv_stream_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed directory into typed trip records, reading each file once."""
    replay, feed_dir = _prepare_feed_replay(spark, data_dir)
    job_dirs = (feed_dir, replay.output_dir, replay.checkpoint_dir)
    return feed_jobs.ingest_feed(spark, *job_dirs, pace=replay).select(*RECORD_COLUMNS)


def hourly_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip counts per drop-off hour passed to a callback as each window closes."""
    replay, feed_dir = _prepare_feed_replay(spark, data_dir)
    sink = BatchDirectorySink(replay.output_dir, _COUNTS_SCHEMA)
    feed_jobs.publish_trip_counts(spark, feed_dir, sink, pace=replay)
    return sink.read(spark).drop("batch_id")


def processing_time_trigger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return finalized hourly trip counts and their batch IDs, using a processing-time trigger."""
    replay = Replay(
        spark, Polling(every=0.25, timeout=feed_jobs.POLLING_TIMEOUT_SECONDS)
    )
    feed_dir = replay.add_lines(read_lines(spark, data_dir))
    sink = BatchDirectorySink(replay.output_dir, _COUNTS_SCHEMA)
    feed_jobs.publish_trip_counts(spark, feed_dir, sink, pace=replay)
    return sink.read(spark)


def console_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every row the console sink printed for the running hourly office arrival counts."""
    replay, feed_dir = _prepare_feed_replay(spark, data_dir)
    delivery_nos = replay.outstanding()
    utc_context = session_settings(spark, {"spark.sql.session.timeZone": "UTC"})
    with utc_context, recorded_console(spark) as tables:
        feed_jobs.show_site_arrivals(spark, feed_dir, pace=replay)
    console_rows = [
        (delivery_no, position, cells)
        for delivery_no, table in zip(delivery_nos, tables, strict=True)
        for position, cells in enumerate(table, 1)
    ]
    schema = "delivery_no int, row_position bigint, cells array<string>"
    start, end, count = (F.col("cells")[i] for i in range(3))
    return spark.createDataFrame(console_rows, schema).select(
        "delivery_no",
        "row_position",
        parse_field(start, "timestamp").alias("window_start"),
        parse_field(end, "timestamp").alias("window_end"),
        count.cast("long").alias("event_count"),
    )


def hourly_zone_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last batch of sorted hourly drop-off counts across both office buildings."""
    replay, feed_dir = _prepare_feed_replay(spark, data_dir)
    sink = BatchDirectorySink(replay.output_dir, _COUNTS_SCHEMA)
    replay.deliver_all()
    feed_jobs.show_site_arrivals(spark, feed_dir, also=sink, pace=BacklogTrigger())
    return with_row_number(sink.read_last(spark), "window_start", "row_position")


def zone_arrival_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last batch of sorted ten-minute drop-off counts for each office building."""
    replay, feed_dir = _prepare_feed_replay(spark, data_dir)
    sink = BatchDirectorySink(replay.output_dir, _TREND_SCHEMA)
    replay.deliver_all()
    feed_jobs.show_site_trend(spark, feed_dir, also=sink, pace=BacklogTrigger())
    return with_row_number(sink.read_last(spark), "window_start", "row_position")


def arrival_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the office doubling alerts after processing the whole feed, including late data."""
    replay, feed_dir = _prepare_feed_replay(spark, data_dir)
    sink = BatchDirectorySink(replay.output_dir, _ALERTS_SCHEMA)
    replay.deliver_all()
    feed_jobs.show_site_alerts(spark, feed_dir, also=sink, pace=BacklogTrigger())
    return sink.read_last(spark)


def spike_alert_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages written to the durable office alert log."""
    replay, feed_dir = _prepare_feed_replay(spark, data_dir)
    job_dirs = (feed_dir, replay.output_dir, replay.checkpoint_dir)
    return feed_jobs.log_site_alerts(spark, *job_dirs, pace=replay)


def hourly_counts_csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the backlog's finalized hourly counts to CSV and return them with their raw lines."""
    replay, feed_dir = _prepare_feed_replay(spark, data_dir)
    replay.deliver_all()
    job_dirs = (feed_dir, replay.output_dir, replay.checkpoint_dir)
    feed_jobs.write_trip_counts_csv(spark, *job_dirs, pace=BacklogTrigger())
    lines = read_dir_or_empty(spark, replay.output_dir, "csv_line string", "text")
    return lines.withColumn("row", F.from_csv("csv_line", _COUNTS_SCHEMA)).select(
        "row.*", "csv_line"
    )


def zone_arrivals_parquet_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append finalized hourly drop-off counts across both offices to Parquet and return them."""
    replay, feed_dir = _prepare_feed_replay(spark, data_dir)
    job_dirs = (feed_dir, replay.output_dir, replay.checkpoint_dir)
    return feed_jobs.write_site_arrivals(spark, *job_dirs, pace=replay)


def arrival_trend_table_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each office's finalized ten-minute counts from a CSV-backed catalog table."""
    replay, feed_dir = _prepare_feed_replay(spark, data_dir)
    table_name = f"arrival_trend_{uuid.uuid4().hex}"
    return feed_jobs.write_site_trend_table(
        spark,
        feed_dir,
        table_name,
        replay.checkpoint_dir,
        table_dir=replay.output_dir,
        pace=replay,
    )


def arrival_trend_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the ten-minute counts updated by each delivery, as published to a dashboard."""
    replay, feed_dir = _prepare_feed_replay(spark, data_dir)
    sink = BatchDirectorySink(replay.output_dir, f"delivery_no int, {_TREND_SCHEMA}")

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        sink(batch_df.withColumn("delivery_no", F.lit(replay.delivery_no)), batch_id)

    feed_jobs.publish_site_trend_updates(spark, feed_dir, on_batch, pace=replay)
    return sink.read(spark).drop("batch_id")


def hourly_counts_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly trip counts tagged by run number, restarting the job for each delivery."""
    replay, feed_dir = _prepare_feed_replay(spark, data_dir)
    job_dirs = (feed_dir, replay.output_dir, replay.checkpoint_dir)
    return replay.restart_per_delivery(
        lambda run_no: feed_jobs.write_trip_counts(
            spark, *job_dirs, run_no=run_no, pace=BacklogTrigger()
        )
    )


def stream_dedup_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return finalized hourly trip counts after deduplicating the feed lines."""
    replay, feed_dir = _prepare_feed_replay(spark, data_dir)
    job_dirs = (feed_dir, replay.output_dir, replay.checkpoint_dir)
    return feed_jobs.write_distinct_trip_counts(spark, *job_dirs, pace=replay)


def stream_clock_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return finalized hourly counts, quarantining records dated over an hour after receipt."""
    replay = Replay(spark)
    trips_dir = replay.add_rows("trips", read_table(spark, data_dir, "unchecked_trips"))
    trips = watch_table(spark, trips_dir, "unchecked_trips")
    job_dirs = (replay.output_dir, replay.folder("quarantine"), replay.checkpoint_dir)
    return replay.restart_per_delivery(
        lambda run_no: write_guarded_trip_counts(
            trips, *job_dirs, run_no=run_no, pace=BacklogTrigger()
        )
    )


def stream_two_feed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly trip counts per fleet, up to the watermark of the slower of the two feeds."""
    replay, input_dirs = Replay(spark), []
    for fleet in FLEETS:
        fleet_trips = read_table(spark, data_dir, f"{fleet}_trips")
        dropoff_times = fleet_trips.select(
            "delivery_no", get_fleet_column_name(fleet, "dropoff_datetime")
        )
        input_dirs.append(replay.add_rows(fleet, dropoff_times))
    job_dirs = (*input_dirs, replay.output_dir, replay.checkpoint_dir)
    return replay.restart_per_delivery(
        lambda _: write_fleet_counts(spark, *job_dirs, pace=BacklogTrigger())
    )


def _prepare_feed_replay(spark: SparkSession, data_dir: str) -> tuple[Replay, str]:
    replay = Replay(spark)
    return replay, replay.add_lines(read_lines(spark, data_dir))
