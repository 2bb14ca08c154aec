"""A persistent table of trip records, deduplicated within and across deliveries."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.clock import DAY, window_index
from tripflow.functions.trips import DIGEST_COLUMNS, EVENT_TIME, record_digest
from tripflow.operators.skew import BROADCAST_LIMIT_BYTES
from tripflow.sources.layouts import RECORD_COLUMNS, RECORD_SCHEMA
from tripflow.storage import scratch
from tripflow.storage.batch_table import BatchTable

_SCHEMA = (
    "digest_high bigint, digest_low bigint, is_update boolean,"
    " first_copy struct<delivery_no: int, received_at: timestamp, trip_id: bigint>,"
    f" copy_count bigint, last_received_at timestamp, {RECORD_SCHEMA}"
)


class TripStore:
    """The trip table in ``folder``, partitioned by drop-off day so duplicates share a partition.

    Each record is written once. A redelivery appends a narrow update row keyed by the record's
    digest, so a late row adds one row instead of rewriting its partition.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = BatchTable(spark, folder, _SCHEMA)

    def read(self) -> DataFrame:
        """Return each distinct record with its earliest copy, copy count and last received time."""
        stored_rows = self.table.read()
        updates = stored_rows.filter("is_update").groupBy(*DIGEST_COLUMNS)
        updates = updates.agg(
            F.min("first_copy").alias("first_other"),
            F.sum("copy_count").alias("other_count"),
            F.max("last_received_at").alias("last_other"),
        )
        # Materialize the updates first, or Spark shuffles every record before it knows their size.
        updates = scratch.store(updates).broadcast_up_to(BROADCAST_LIMIT_BYTES)
        earliest_copy = F.least("first_copy", "first_other")
        return (
            stored_rows.filter("NOT is_update")
            .join(updates, list(DIGEST_COLUMNS), "left")
            .select(
                earliest_copy.trip_id.alias("trip_id"),
                earliest_copy.delivery_no.alias("first_delivery_no"),
                (F.col("copy_count") + F.zeroifnull("other_count")).alias("copy_count"),
                F.greatest("last_received_at", "last_other").alias("last_received_at"),
                *RECORD_COLUMNS,
            )
        )


def get_delivery_days(records: DataFrame) -> DataFrame:
    """Return the distinct pairs of ``delivery_no`` and drop-off ``day`` in ``records``."""
    return records.select(
        "delivery_no", window_index(EVENT_TIME, DAY).alias("day")
    ).distinct()


def merge_delivery(
    store: TripStore,
    records: DataFrame,
    delivery_no: int,
    days: Collection[int | None] | None = None,
) -> None:
    """Insert a delivery's new records and count its duplicates of existing ones.

    A record keeps the ``trip_id`` of its earliest copy. Merges are idempotent and can run in any
    order. Only the digests in the affected day partitions are read from the store.
    Passing all of the delivery's ``days``, from :func:`get_delivery_days`, avoids an extra scan.
    """
    if store.table.holds(delivery_no):
        return
    delivery_records = records.filter(F.col("delivery_no") == delivery_no)
    if days is None:
        days = [row.day for row in get_delivery_days(delivery_records).collect()]
    # Grouping by the join key leaves the records partitioned and sorted for the sort-merge join.
    deduplicated = (
        delivery_records.groupBy(*record_digest())
        .agg(
            *(F.max(name).alias(name) for name in RECORD_COLUMNS),
            F.min(F.struct("delivery_no", "received_at", "trip_id")).alias(
                "first_copy"
            ),
            F.count("*").alias("copy_count"),
            F.max("received_at").alias("last_received_at"),
        )
        .withColumn("day", window_index(EVENT_TIME, DAY))
    )
    existing_digests = (
        store.table.read(days)
        .filter("NOT is_update")
        .select(*DIGEST_COLUMNS, F.lit(True).alias("is_update"))
    )
    flagged_records = deduplicated.join(
        existing_digests.hint("merge"), list(DIGEST_COLUMNS), "left"
    )
    insert_only_columns = {
        name: F.when(~F.col("is_update"), F.col(name)) for name in RECORD_COLUMNS
    }
    store.table.add(
        flagged_records.fillna(False, "is_update").withColumns(insert_only_columns),
        delivery_no,
    )
