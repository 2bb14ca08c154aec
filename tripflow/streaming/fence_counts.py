"""End-to-end streaming pipeline from the raw feed to counts per permanent or temporary geofence."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.clock import HOUR
from tripflow.operators.geofence import FenceIndex
from tripflow.sources.tables import watch_table
from tripflow.storage.files import make_dirs
from tripflow.streaming import sinks
from tripflow.streaming.event_matches import PAIR_SCHEMA, write_event_matches
from tripflow.streaming.feed_jobs import ingest_feed
from tripflow.streaming.runner import STATELESS, BacklogTrigger, Run
from tripflow.streaming.zone_tables import ArrivalCountsTable, upsert_zone_counts


def update_fence_counts(
    spark: SparkSession,
    input_dir: str,
    zones: FenceIndex,
    events: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    *,
    width: int = HOUR,
    time_zone: str = "UTC",
) -> DataFrame:
    """Ingest new feed files and events, and update the hourly counts for every geofence.

    The stages write to ``trips``, ``matches``, ``zone-counts`` and ``event-counts`` under
    ``output_dir``. Each has its own checkpoint, so the job can be stopped safely at any point.
    """

    def prepare_stage_dirs(stage: str) -> tuple[str, str]:
        make_dirs(spark, f"{output_dir}/{stage}")
        return f"{output_dir}/{stage}", f"{checkpoint_dir}/{stage}"

    ingest_feed(
        spark,
        input_dir,
        *prepare_stage_dirs("trips"),
        pace=BacklogTrigger(),
        time_zone=time_zone,
    )
    trips = watch_table(spark, f"{output_dir}/trips", "taxi_trips")
    zone_counts = upsert_zone_counts(
        trips,
        zones,
        *prepare_stage_dirs("zone-counts"),
        pace=BacklogTrigger(),
        width=width,
    )
    write_event_matches(
        trips, events, *prepare_stage_dirs("matches"), pace=BacklogTrigger()
    )
    event_counts = _count_matches(
        spark, f"{output_dir}/matches", *prepare_stage_dirs("event-counts"), width
    )
    return _to_fence_counts(zone_counts, "zone").union(
        _to_fence_counts(event_counts, "event")
    )


def _count_matches(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    width: int,
) -> DataFrame:
    matches = spark.readStream.schema(PAIR_SCHEMA).parquet(
        input_dir, recursiveFileLookup=True
    )
    counts_table = ArrivalCountsTable(spark, output_dir, "event_id", width)
    arrivals = matches.withColumnRenamed("matched_in", "delivery_no")
    sinks.write_to_tables(
        arrivals, counts_table.add, Run(BacklogTrigger(), checkpoint_dir, STATELESS)
    )
    return counts_table.read()


def _to_fence_counts(counts: DataFrame, source: str) -> DataFrame:
    fence_key_columns = F.lit(source).alias("source"), F.col(f"{source}_id").alias(
        "fence_id"
    )
    return counts.select(*fence_key_columns, "window_start", "arrival_count")
