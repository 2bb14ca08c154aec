"""Start a streaming query, run it under a trigger policy, and stop it."""

import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tripflow.functions.clock import format_interval
from tripflow.session import session_settings
from tripflow.storage.files import is_on_local_disk
from tripflow.storage.workspace import is_local, make_unique_dir_path

_STREAMING_CLASSES = "org.apache.spark.sql.execution.streaming"
_MIN_LISTING_TASKS = 16
# Grace period after the timeout for a query to finish polling for new files.
_GRACE_SECONDS = 2

_BASE_STREAMING_CONF = {
    # Finalize a delivery's windows without waiting for more input.
    "spark.sql.streaming.noDataMicroBatches.enabled": True,
    # A union of streams uses the watermark of its slowest input.
    "spark.sql.streaming.multipleWatermarkPolicy": "min",
    # Merge sessions within each partition before a hot key is shuffled to a single task.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": True,
    # Unlike the default type, this one has statistics that let timestamp filters skip files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Local mode only. The local file system has cheap file opens, atomic renames and its own checksums,
# and the default checkpoint manager would spawn several shell commands per file.
_LOCAL_DISK_CONF = {
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_CLASSES}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": False,
}

_ROCKSDB_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        f"{_STREAMING_CLASSES}.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": True,
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": False,
}


class TriggerPolicy(Protocol):
    """Controls when a query polls for input and how long it runs."""

    def trigger(self, writer: DataStreamWriter) -> DataStreamWriter:
        """Set the trigger of a query that is about to start."""

    def wait(self, query: StreamingQuery) -> None:
        """Block until the query should stop."""


@dataclass(frozen=True)
class Polling:
    """Poll for new files at intervals of ``every`` seconds, indefinitely or for ``timeout`` seconds.

    If the query is still processing at the timeout, the job fails instead of returning partial results.
    """

    every: float
    timeout: float | None = None

    def trigger(self, writer: DataStreamWriter) -> DataStreamWriter:
        return writer.trigger(processingTime=format_interval(self.every))

    def wait(self, query: StreamingQuery) -> None:
        if query.awaitTermination(self.timeout):
            return
        grace_deadline = time.monotonic() + _GRACE_SECONDS
        while not query.status["message"].startswith("Waiting for"):
            if time.monotonic() > grace_deadline:
                raise self.interruption()
            if query.awaitTermination(0.02):
                return

    def interruption(self) -> TimeoutError:
        """Build the error raised when the timeout interrupts processing."""
        return TimeoutError(
            f"the job was still at work when its {self.timeout} seconds were over"
        )


@dataclass(frozen=True)
class BacklogTrigger:
    """Process all new files in a single micro-batch, then stop.

    Files are not necessarily in event-time order, so splitting them across batches would drop
    rows as late data.
    """

    def trigger(self, writer: DataStreamWriter) -> DataStreamWriter:
        return writer.trigger(availableNow=True)

    def wait(self, query: StreamingQuery) -> None:
        query.awaitTermination()


@dataclass(frozen=True)
class ConcurrentJobTrigger:
    """Run alongside ``job`` with the same trigger policy (``pace``), then process remaining input."""

    pace: TriggerPolicy
    job: Callable[[], object]

    def trigger(self, writer: DataStreamWriter) -> DataStreamWriter:
        return self.pace.trigger(writer)

    def wait(self, query: StreamingQuery) -> None:
        self.job()
        query.processAllAvailable()


@dataclass(frozen=True)
class StateSize:
    """A query's state size, expressed as a fraction of the session's shuffle partitions.

    Every state partition writes files in every batch, and the partition count is fixed on the
    first run, so a query with a few hundred keys should not get thousands of partitions.
    """

    partition_share: float
    store_settings: Mapping[str, object] = field(default_factory=dict)

    def settings(self, spark: SparkSession) -> dict[str, object]:
        """Return the shuffle partition and state store settings to start the query with."""
        max_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        if is_local(spark):
            max_partitions = min(max_partitions, spark.sparkContext.defaultParallelism)
        num_partitions = max(1, int(max_partitions * self.partition_share))
        return {"spark.sql.shuffle.partitions": num_partitions, **self.store_settings}


PER_WINDOW_STATE = StateSize(1 / 32)
PER_ZONE_STATE = StateSize(1 / 2)
# State that grows with the row count or is never evicted is stored on disk in RocksDB.
UNBOUNDED_STATE = StateSize(1, _ROCKSDB_CONF)
STATELESS = StateSize(1)


@dataclass(frozen=True)
class Run:
    """Runs a streaming query. Without a ``checkpoint_dir``, every run starts from scratch."""

    pace: TriggerPolicy
    checkpoint_dir: str | None = None
    state: StateSize = PER_WINDOW_STATE

    def __call__(
        self,
        df: DataFrame,
        mode: str,
        start: Callable[[DataStreamWriter], StreamingQuery],
    ) -> StreamingQuery:
        """Run ``df`` to completion in the given output mode, using ``start`` to attach the sink."""
        spark = df.sparkSession
        checkpoint_dir = self.checkpoint_dir or make_unique_dir_path(
            spark, "checkpoint"
        )
        writer = df.writeStream.outputMode(mode).option(
            "checkpointLocation", checkpoint_dir
        )
        disk_conf = (
            _LOCAL_DISK_CONF
            if is_local(spark) and is_on_local_disk(spark, checkpoint_dir)
            else {}
        )
        query_conf = {**_BASE_STREAMING_CONF, **disk_conf, **self.state.settings(spark)}
        with session_settings(spark, _get_file_listing_conf(spark)):
            # A query copies the config at startup, but its sources keep using the session's config.
            with session_settings(spark, query_conf):
                query = start(self.pace.trigger(writer))
            try:
                self.pace.wait(query)
            finally:
                query.stop()
        return query


def _get_file_listing_conf(spark: SparkSession) -> dict[str, int]:
    """Return config for one listing task per core. One per file is slower than reading the files."""
    num_tasks = max(spark.sparkContext.defaultParallelism, _MIN_LISTING_TASKS)
    return {"spark.sql.sources.parallelPartitionDiscovery.parallelism": num_tasks}
