"""An append-only, date-partitioned Parquet table where each batch writes only its changed rows."""

import uuid
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.storage import files

DAY_COLUMN = "day"


@dataclass(frozen=True)
class BatchTable:
    """A single-writer table partitioned as ``day=<day>/batch_id=<batch>``.

    Days are counted from the epoch, with None for the null partition. Files are immutable: a later
    batch updates a row by appending a new version. Each batch is staged and then committed by
    renames, so it becomes visible atomically. The next writer completes a commit interrupted by a
    crash.
    """

    spark: SparkSession
    folder: str
    schema: str

    def days(self) -> list[int | None]:
        """List the day partitions that contain rows."""
        day_values = (
            name.partition("=")[2] for name in files.list_dir(self.spark, self.folder)
        )
        return [
            None if value == files.NULL_PARTITION else int(value)
            for value in day_values
            if value
        ]

    def read(self, days: Collection[int | None] | None = None) -> DataFrame:
        """Read all row versions, with ``day`` and ``batch_id``, listing files only for ``days``."""
        schema = f"{self.schema}, {DAY_COLUMN} bigint, batch_id bigint"
        paths = [
            self._day_folder(day) for day in self.days() if days is None or day in days
        ]
        if not paths:
            return files.create_empty_df(self.spark, schema)
        df = (
            self.spark.read.schema(schema)
            .option("basePath", self.folder)
            .parquet(*paths)
        )
        return df.filter(~F.col("batch_id").isin(self._pending()))

    def days_of(self, batch_id: int) -> list[int | None]:
        """List the day partitions that a committed batch wrote to."""
        return [
            day
            for day in self.days()
            if files.exists(self.spark, self._part(day, batch_id))
        ]

    def read_part(self, day: int | None, batch_id: int) -> DataFrame:
        """Read the rows that a committed batch wrote to one day partition."""
        return files.read_dir_or_empty(
            self.spark, self._part(day, batch_id), self.schema
        )

    def latest(
        self, keys: Sequence[str], days: Collection[int | None] | None = None
    ) -> DataFrame:
        """Return the latest row version per ``keys`` and day. A row's day must never change."""
        versions = self.read(days)
        values = F.struct(*versions.drop(*keys, DAY_COLUMN, "batch_id").columns)
        latest_df = versions.groupBy(*keys, DAY_COLUMN).agg(
            F.max_by(values, "batch_id").alias("row")
        )
        return latest_df.select(*keys, "row.*", DAY_COLUMN)

    def holds(self, batch_id: int) -> bool:
        """Complete any pending commits, then return whether the batch is committed."""
        self._publish_pending()
        return files.exists(self.spark, f"{self.folder}/_published/{batch_id}")

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Append ``df``, which needs a ``day`` column, unless the batch is already committed."""
        if self.holds(batch_id):
            return
        attempt_dir = f"{self.folder}/_attempt-{uuid.uuid4().hex}"
        # Rebalance to avoid small files while still splitting very large partitions.
        df.hint("rebalance", DAY_COLUMN).write.partitionBy(DAY_COLUMN).parquet(
            attempt_dir
        )
        self._move(attempt_dir, "_pending", str(batch_id))
        self._publish_pending()

    def _day_folder(self, day: int | None) -> str:
        return (
            f"{self.folder}/{DAY_COLUMN}={files.NULL_PARTITION if day is None else day}"
        )

    def _part(self, day: int | None, batch_id: int) -> str:
        return f"{self._day_folder(day)}/batch_id={batch_id}"

    def _pending(self) -> list[int]:
        return list(map(int, files.list_dir(self.spark, f"{self.folder}/_pending")))

    def _publish_pending(self) -> None:
        for batch_id in self._pending():
            staging_dir = f"{self.folder}/_pending/{batch_id}"
            for name in files.list_dir(self.spark, staging_dir):
                if name.startswith(f"{DAY_COLUMN}="):
                    self._move(f"{staging_dir}/{name}", name, f"batch_id={batch_id}")
            self._move(staging_dir, "_published", str(batch_id))

    def _move(self, source: str, parent: str, name: str) -> None:
        files.make_dirs(self.spark, f"{self.folder}/{parent}")
        files.move(self.spark, source, f"{self.folder}/{parent}/{name}")
