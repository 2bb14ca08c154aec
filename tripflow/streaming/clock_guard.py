"""Hourly trip counts that protect the watermark from meter clocks running far ahead."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.clock import HOUR, add_seconds
from tripflow.functions.trips import EVENT_TIME
from tripflow.operators.windows import watermarked_window_count
from tripflow.storage.files import read_dir_or_empty
from tripflow.streaming import sinks
from tripflow.streaming.feed_jobs import EVERY_TEN_SECONDS, HOURLY_WATERMARK_DELAY
from tripflow.streaming.runner import (
    STATELESS,
    ConcurrentJobTrigger,
    TriggerPolicy,
    Run,
)


def write_guarded_trip_counts(
    trips: DataFrame,
    output_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    *,
    run_no: int = 0,
    pace: TriggerPolicy = EVERY_TEN_SECONDS,
    width: int = HOUR,
    delay: int = HOURLY_WATERMARK_DELAY,
    lead: int = HOUR,
) -> DataFrame:
    """Append the trip count of each closed hourly window, quarantining future-dated drop-offs.

    A single future-dated row would advance the watermark and close every open window. Rows more
    than ``lead`` seconds ahead of their ``received_at`` are therefore written unchanged to
    ``quarantine_dir`` and excluded from the counts.
    """
    is_future_dated = (F.col(EVENT_TIME) > add_seconds("received_at", lead)).eqNullSafe(
        True
    )
    valid_trips = trips.filter(F.isnotnull(EVENT_TIME) & ~is_future_dated)
    counts = watermarked_window_count(valid_trips, width, delay).withColumn(
        "emitted_in", F.lit(run_no)
    )

    def write_counts() -> None:
        sinks.write_to_dir(counts, output_dir, Run(pace, f"{checkpoint_dir}/counts"))

    quarantine_run = Run(
        ConcurrentJobTrigger(pace, write_counts),
        f"{checkpoint_dir}/quarantine",
        STATELESS,
    )
    sinks.write_to_dir(trips.filter(is_future_dated), quarantine_dir, quarantine_run)
    return read_dir_or_empty(trips.sparkSession, output_dir, counts.schema)
