"""Queries that replay recorded trips through the streaming zone jobs and return their output."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tripflow.operators.records import DROPOFF_COLUMNS
from tripflow.operators.zones import index_zones
from tripflow.sources.tables import (
    read_events,
    read_lines,
    read_trips,
    read_zones,
    watch_table,
)
from tripflow.storage.files import make_dirs
from tripflow.streaming import zone_jobs, zone_tables
from tripflow.streaming.cooldown import write_notifications
from tripflow.streaming.event_matches import write_event_matches
from tripflow.streaming.fence_counts import update_fence_counts
from tripflow.streaming.replay import Replay
from tripflow.streaming.runner import BacklogTrigger


def stream_all_zone_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return doubling alerts for all zones, each with the delivery that closed its window."""
    return _run_with_restart_per_delivery(spark, data_dir, zone_jobs.write_zone_alerts)


def stream_zone_silence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect when a previously active zone has no arrivals for an hour or more."""
    return _run_with_restart_per_delivery(
        spark, data_dir, zone_jobs.write_zone_silences
    )


def stream_alert_cooldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return doubling alerts throttled to one per zone per hour, with the number suppressed."""
    replay, trips = _prepare_trip_replay(spark, data_dir)
    zone_index = index_zones(read_zones(spark, data_dir))
    alerts_dir = replay.folder("alerts")
    alerts_checkpoint = replay.folder("alerts-checkpoint")
    make_dirs(spark, alerts_dir)

    def detect_and_notify(_delivery_no: int) -> DataFrame:
        zone_jobs.write_zone_alerts(
            trips, zone_index, alerts_dir, alerts_checkpoint, pace=BacklogTrigger()
        )
        job_dirs = (alerts_dir, replay.output_dir, replay.checkpoint_dir)
        return write_notifications(spark, *job_dirs, pace=BacklogTrigger())

    return replay.restart_per_delivery(detect_and_notify)


def stream_sliding_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count arrivals per venue and terminal in one-hour windows that slide every ten minutes."""
    return _run_replay_job(
        spark, data_dir, zone_jobs.write_sliding_arrivals, "venue", "terminal"
    )


def stream_hourly_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return finalized hourly arrival counts per zone, with each hour's peak ten-minute window."""
    return _run_replay_job(spark, data_dir, zone_jobs.write_hourly_peaks)


def stream_zone_counts_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table of arrival counts per zone and hour after upserting all deliveries."""
    return _run_replay_job(spark, data_dir, zone_tables.upsert_zone_counts)


def stream_arrival_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize arrivals at buildings and venues with a five-minute inactivity gap."""
    return _run_replay_job(
        spark, data_dir, zone_tables.write_arrival_sessions, "building", "venue"
    )


def stream_alert_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the doubling alerts that each delivery immediately raised, revised or retracted."""
    return _run_replay_job(spark, data_dir, zone_tables.write_alert_revisions)


def feed_to_fence_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly arrival counts per zone and event, updated incrementally from the raw feed."""
    replay = Replay(spark)
    zone_index = index_zones(read_zones(spark, data_dir))
    feed_dir = replay.add_lines(read_lines(spark, data_dir))
    events_dir = replay.add_rows("events", read_events(spark, data_dir))
    events = watch_table(spark, events_dir, "event_zones")
    job_dirs = (replay.output_dir, replay.checkpoint_dir)
    return replay.restart_per_delivery(
        lambda _: update_fence_counts(spark, feed_dir, zone_index, events, *job_dirs)
    )


def stream_event_zone_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join trips to temporary events, tagging each match with the delivery that completed it."""
    replay, trips = _prepare_trip_replay(spark, data_dir, "trip_id")
    events_dir = replay.add_rows("events", read_events(spark, data_dir))
    events = watch_table(spark, events_dir, "event_zones")
    return replay.restart_per_delivery(
        lambda _: write_event_matches(
            trips,
            events,
            replay.output_dir,
            replay.checkpoint_dir,
            pace=BacklogTrigger(),
        )
    )


def _prepare_trip_replay(
    spark: SparkSession, data_dir: str, *columns: str
) -> tuple[Replay, DataFrame]:
    replay = Replay(spark)
    dropoffs = read_trips(spark, data_dir).select(
        "delivery_no", *DROPOFF_COLUMNS, *columns
    )
    return replay, watch_table(spark, replay.add_rows("trips", dropoffs), "taxi_trips")


def _run_replay_job(
    spark: SparkSession, data_dir: str, job: Callable[..., DataFrame], *kinds: str
) -> DataFrame:
    replay, trips = _prepare_trip_replay(spark, data_dir)
    zone_index = index_zones(read_zones(spark, data_dir, *kinds))
    return job(trips, zone_index, replay.output_dir, replay.checkpoint_dir, pace=replay)


def _run_with_restart_per_delivery(
    spark: SparkSession, data_dir: str, job: Callable[..., DataFrame]
) -> DataFrame:
    replay, trips = _prepare_trip_replay(spark, data_dir)
    zone_index = index_zones(read_zones(spark, data_dir))
    job_dirs = (replay.output_dir, replay.checkpoint_dir)
    return replay.restart_per_delivery(
        lambda run_no: job(
            trips, zone_index, *job_dirs, run_no=run_no, pace=BacklogTrigger()
        )
    )
