"""Join a stream of trips to a stream of temporary geofences, regardless of arrival order.

Late data is never dropped, so both sides must be retained indefinitely. A stream-stream join would
hold every trip in the state store. Instead, both sides are written to Parquet, partitioned by day,
and each micro-batch reads only the partitions that its new rows can match.

Each micro-batch is scanned once and written to the trips table. Event rows have no drop-off time,
so they land in that table's null partition. From there they are copied to the day partitions of
the events table without scanning any trips.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.clock import DAY, window_index
from tripflow.functions.geometry import is_valid
from tripflow.functions.trips import EVENT_TIME, dropoff_point
from tripflow.operators.events import match_events, filter_valid_events
from tripflow.operators.records import filter_timed_trips
from tripflow.sources.tables import RING_TYPE
from tripflow.storage.batch_table import BatchTable
from tripflow.storage.scratch import ScratchScope
from tripflow.streaming import sinks
from tripflow.streaming.feed_jobs import EVERY_TEN_MINUTES
from tripflow.streaming.runner import STATELESS, TriggerPolicy, Run

PAIR_SCHEMA = (
    "event_id bigint, trip_id bigint, dropoff_datetime timestamp, matched_in int"
)
_EVENT_SCHEMA = f"event_id bigint, delivery_no int, starts_at timestamp, ends_at timestamp, ring {RING_TYPE}"
_TRIP_SCHEMA = (
    "trip_id bigint, delivery_no int, dropoff_datetime timestamp,"
    f" dropoff_longitude double, dropoff_latitude double, event struct<{_EVENT_SCHEMA}>"
)
# An event is written to every day partition it spans. Events spanning more days than this go to
# the null partition instead, which is always read.
_MAX_EVENT_PARTITION_DAYS = 31


def write_event_matches(
    trips: DataFrame,
    events: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    *,
    pace: TriggerPolicy = EVERY_TEN_MINUTES,
) -> DataFrame:
    """Write each matching event-trip pair once, with the later of its two delivery numbers.

    A null ``trip_id`` fails the job.
    """
    spark = trips.sparkSession
    match_sink = sinks.BatchDirectorySink(output_dir, PAIR_SCHEMA)
    trip_history = BatchTable(spark, f"{checkpoint_dir}/trips", _TRIP_SCHEMA)
    event_history = BatchTable(spark, f"{checkpoint_dir}/events", _EVENT_SCHEMA)

    point = dropoff_point()
    trip_id = F.coalesce("trip_id", F.raise_error("a trip has no trip_id")).alias(
        "trip_id"
    )
    trips = filter_timed_trips(trips).filter(is_valid(point))
    trips = trips.select(trip_id, "delivery_no", EVENT_TIME, *point)
    events = filter_valid_events(events).select(
        "event_id", "delivery_no", "starts_at", "ends_at", "ring"
    )
    trip_day = window_index(EVENT_TIME, DAY)
    first_day = window_index("starts_at", DAY)
    last_day = window_index("ends_at", DAY)
    event_days = F.when(
        last_day - first_day < _MAX_EVENT_PARTITION_DAYS,
        F.sequence(first_day, last_day),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        trip_history.add(batch_df.withColumn("day", trip_day), batch_id)
        trip_days = [day for day in trip_history.days_of(batch_id) if day is not None]
        with ScratchScope() as scratch:
            new_events = scratch.store(
                trip_history.read_part(None, batch_id).select("event.*"),
                periods=F.collect_set(F.array(first_day, last_day)),
            )
            partition_day = F.explode_outer(event_days).alias("day")
            event_history.add(
                new_events.rows.select(*events.columns, partition_day), batch_id
            )
        event_day_ranges = new_events.measures["periods"]
        match_sink(
            _find_new_matches(
                trip_history, event_history, batch_id, trip_days, event_day_ranges
            ),
            batch_id,
        )

    combined_stream = trips.unionByName(
        events.select(F.struct("*").alias("event")), allowMissingColumns=True
    )
    sinks.write_to_tables(
        combined_stream, process_batch, Run(pace, f"{checkpoint_dir}/query", STATELESS)
    )
    return match_sink.read(spark).drop("batch_id")


def _find_new_matches(
    trip_history: BatchTable,
    event_history: BatchTable,
    batch_id: int,
    trip_days: list[int],
    event_day_ranges: list[list[int]],
) -> DataFrame:
    """Return the event-trip matches where at least one side arrived in this batch."""
    is_new = F.col("batch_id") == batch_id
    is_current_or_earlier = F.col("batch_id") <= batch_id
    stored_days = (day for day in trip_history.days() if day is not None)
    event_days = [
        day
        for day in stored_days
        if any(start <= day <= end for start, end in event_day_ranges)
    ]
    days_to_scan = {*trip_days, *event_days}
    trips = (
        trip_history.read(days_to_scan)
        .filter(is_current_or_earlier & (is_new | F.col("day").isin(event_days)))
        .withColumn("new_trip", is_new)
        .drop("event")
    )
    events = (
        event_history.read({*days_to_scan, None})
        .filter(is_current_or_earlier)
        .groupBy("event_id", "starts_at", "ends_at", "ring")
        .agg(
            F.min("delivery_no").alias("event_delivery_no"),
            F.every(is_new).alias("new_event"),
        )
    )
    matches = match_events(trips, events, where=F.col("new_trip") | F.col("new_event"))
    matched_in = F.greatest("delivery_no", "event_delivery_no").alias("matched_in")
    return matches.select("event_id", "trip_id", EVENT_TIME, matched_in)
