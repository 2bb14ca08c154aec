"""Streaming trip counts over separate per-fleet feeds that can lag each other by hours."""

from functools import reduce
from itertools import starmap

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tripflow.functions.clock import HOUR
from tripflow.functions.trips import EVENT_TIME, fleet_counts
from tripflow.operators.records import normalize_column_names
from tripflow.operators.windows import Watermark, flatten_window, time_window
from tripflow.sources.tables import SCHEMAS
from tripflow.storage.files import read_dir_or_empty
from tripflow.streaming import sinks
from tripflow.streaming.feed_jobs import EVERY_TEN_SECONDS, HOURLY_WATERMARK_DELAY
from tripflow.streaming.runner import TriggerPolicy, Run

_MAX_EVENT_TIME_SCHEMA = f"fleet string, {EVENT_TIME} timestamp"


def write_fleet_counts(
    spark: SparkSession,
    yellow_dir: str,
    green_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    *,
    pace: TriggerPolicy = EVERY_TEN_SECONDS,
    width: int = HOUR,
    delay: int = HOURLY_WATERMARK_DELAY,
) -> DataFrame:
    """Append hourly trip counts per fleet once the slower feed's watermark passes the window.

    A row's fleet is determined by its source directory, regardless of its tag. Spark checkpoints
    only the global watermark, not each feed's own. Every start therefore re-emits each feed's
    latest drop-off time as a heartbeat row, which advances its watermark but is not counted.
    """
    fleet_dirs = {"yellow": yellow_dir, "green": green_dir}
    max_event_times_dir = f"{checkpoint_dir}/clocks"
    _record_max_event_times(spark, fleet_dirs, max_event_times_dir)
    heartbeats = spark.readStream.schema(_MAX_EVENT_TIME_SCHEMA).parquet(
        max_event_times_dir
    )
    watermark = Watermark(delay, width)

    def read_watermarked_feed(fleet: str, folder: str) -> DataFrame:
        fleet_heartbeats = heartbeats.filter(F.col("fleet") == fleet).select(
            F.lit(None), EVENT_TIME
        )
        return watermark.on(
            _read_fleet_dropoffs(spark.readStream, fleet, folder).union(
                fleet_heartbeats
            )
        )

    trips = reduce(DataFrame.union, starmap(read_watermarked_feed, fleet_dirs.items()))
    counts = flatten_window(trips.groupBy(time_window(width)).agg(*fleet_counts()))
    return sinks.write_to_dir(
        watermark.off(counts), output_dir, Run(pace, f"{checkpoint_dir}/query")
    )


def _record_max_event_times(
    spark: SparkSession, fleet_dirs: dict[str, str], max_event_times_dir: str
) -> None:
    """Append each feed's latest drop-off time, reading only rows newer than its recorded maximum."""
    event_times = read_dir_or_empty(spark, max_event_times_dir, _MAX_EVENT_TIME_SCHEMA)
    previous_max_micros = dict(
        event_times.groupBy("fleet").agg(F.unix_micros(F.max(EVENT_TIME))).collect()
    )
    for fleet, folder in fleet_dirs.items():
        dropoffs = _read_fleet_dropoffs(spark.read, fleet, folder)
        if previous_max_micros.get(fleet) is not None:
            dropoffs = dropoffs.filter(
                F.col(EVENT_TIME)
                > F.timestamp_micros(F.lit(previous_max_micros[fleet]))
            )
        event_times = event_times.union(dropoffs)
    max_event_times = event_times.groupBy("fleet").agg(
        F.max(EVENT_TIME).alias(EVENT_TIME)
    )
    max_event_times.write.parquet(max_event_times_dir, mode="append")


def _read_fleet_dropoffs(
    reader: DataFrameReader | DataStreamReader, fleet: str, folder: str
) -> DataFrame:
    feed = reader.schema(SCHEMAS[f"{fleet}_trips"]).parquet(
        folder, recursiveFileLookup=True
    )
    return normalize_column_names(feed, fleet).select(
        F.lit(fleet).alias("taxi_type"), EVENT_TIME
    )
