"""Streaming sinks that write to the console, a callback, a directory or a catalog table."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tripflow.storage import files
from tripflow.storage.workspace import freeing_intermediates
from tripflow.streaming.runner import Run

BatchCallback = Callable[[DataFrame, int], None]


def write_to_callback(
    df: DataFrame, mode: str, callback: BatchCallback, run: Run
) -> StreamingQuery:
    """Pass each micro-batch and its ID to a callback. The last batch may be replayed after a crash."""
    return run(df, mode, lambda writer: writer.foreachBatch(callback).start())


def write_to_tables(
    df: DataFrame, update_tables: Callable[[DataFrame, int], object], run: Run
) -> None:
    """Call ``update_tables`` on each micro-batch, then release its intermediate results."""
    _require_checkpoint(run)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with freeing_intermediates():
            update_tables(batch, batch_id)

    write_to_callback(df, "append", process_batch, run)


def write_to_console(
    df: DataFrame, max_rows: int, run: Run, callback: BatchCallback | None = None
) -> StreamingQuery:
    """Print the complete result after each batch, cells untruncated, and pass it to ``callback``."""
    if callback is None:
        options = {"format": "console", "numRows": max_rows, "truncate": False}
        return run(df, "complete", lambda writer: writer.start(**options))

    def show_batch(batch: DataFrame, batch_id: int) -> None:
        print(f"Batch: {batch_id}")
        batch.show(max_rows, truncate=False)

    return write_to_callback(df, "complete", fan_out(show_batch, callback), run)


def write_to_dir(
    df: DataFrame, folder: str, run: Run, file_format: str = "parquet"
) -> DataFrame:
    """Append each row to a directory exactly once. Return its full contents when the query stops."""
    _require_checkpoint(run)
    run(df, "append", lambda writer: writer.start(folder, file_format, timeZone="UTC"))
    return files.read_dir_or_empty(df.sparkSession, folder, df.schema, file_format)


def write_to_table(
    df: DataFrame,
    table_name: str,
    run: Run,
    file_format: str,
    folder: str | None = None,
) -> DataFrame:
    """Like :func:`write_to_dir`, but for a catalog table, created in ``folder`` or the warehouse.

    A new table always gets an explicit path, so a session whose catalog no longer has the table
    reuses its existing files.
    """
    _require_checkpoint(run)
    spark, options = df.sparkSession, {}
    if not spark.catalog.tableExists(table_name):
        options["path"] = (
            folder or f"{spark.conf.get('spark.sql.warehouse.dir')}/{table_name}"
        )
        files.make_dirs(spark, options["path"])
    run(df, "append", lambda writer: writer.toTable(table_name, file_format, **options))
    spark.catalog.refreshTable(table_name)
    return spark.table(table_name)


def fan_out(*callbacks: BatchCallback) -> BatchCallback:
    """Combine several callbacks into one, persisting each batch so it is computed only once."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for callback in callbacks:
                callback(batch, batch_id)
        finally:
            batch.unpersist()

    return process_batch


def print_rows(batch: DataFrame, batch_id: int) -> None:
    """Print a batch of aggregates, fetching one partition at a time."""
    print(f"Batch: {batch_id}")
    string_df = batch.select(*(batch[name].cast("string") for name in batch.columns))
    for row in string_df.toLocalIterator():
        print(*row, sep="\t", flush=True)


def print_messages(batch: DataFrame, batch_id: int) -> None:
    """Print the ``message`` of each alert in a batch."""
    print_rows(batch.select("message"), batch_id)


@dataclass(frozen=True)
class BatchDirectorySink:
    """An idempotent callback that writes each batch to its own directory, so replays add no duplicates."""

    folder: str
    schema: str

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch_dir = f"{self.folder}/batch_id={batch_id}"
        if files.exists(spark, batch_dir):
            # A stateful query commits its state only if the batch is evaluated.
            batch.write.save(format="noop", mode="append")
        else:
            # Readers ignore names with a leading underscore, so they never see a partial batch.
            staging_dir = f"{self.folder}/_attempt-{uuid.uuid4().hex}"
            batch.write.parquet(staging_dir)
            files.move(spark, staging_dir, batch_dir)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all batches, including the ``batch_id`` column."""
        return files.read_dir_or_empty(
            spark, self.folder, f"{self.schema}, batch_id bigint"
        )

    def read_last(self, spark: SparkSession) -> DataFrame:
        """Read the latest batch, which is the final result of a query in complete output mode."""
        dir_names = files.list_dir(spark, self.folder)
        latest_batch_id = max(
            (int(name.partition("=")[2]) for name in dir_names if "=" in name),
            default=0,
        )
        return self.read_batch(spark, latest_batch_id)

    def read_batch(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Read a single batch by ID."""
        return files.read_dir_or_empty(
            spark, f"{self.folder}/batch_id={batch_id}", self.schema
        )


def _require_checkpoint(run: Run) -> None:
    if run.checkpoint_dir is None:
        raise ValueError("a durable sink needs a checkpoint folder to resume from")
