"""A date-partitioned Parquet table where updates rewrite only the affected partitions."""

import json
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripflow.storage import files
from tripflow.storage.scratch import ScratchScope


@dataclass(frozen=True)
class DatePartitionedTable:
    """A single-writer table partitioned by ``date_column``.

    ``days`` are dates expressed as days since the epoch, with None for the null partition.
    """

    spark: SparkSession
    folder: str
    schema: StructType | str
    date_column: str = "dropoff_date"

    def read(self, days: Collection[int | None] | None = None) -> DataFrame:
        """Read the whole table, or only the partitions for ``days``."""
        df = files.read_dir_or_empty(self.spark, self.folder, self.schema)
        if swap := self._unfinished_swap():
            unchanged_df = df.filter(~self._is_on(swap["days"]))
            df = unchanged_df.unionByName(self._read_staged(swap["staged"]))
        return df if days is None else df.filter(self._is_on(days))

    def days_of(self, df: DataFrame) -> list[int | None]:
        """Return the distinct dates in ``df`` as days since the epoch."""
        return [
            day
            for (day,) in df.select(F.unix_date(self.date_column)).distinct().collect()
        ]

    def replace_dates(self, df: DataFrame) -> None:
        """Overwrite the date partitions present in ``df``, leaving the others untouched."""
        self._finish_swap()
        self._overwrite_dates(df)

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Insert ``df``, replacing rows with matching keys. Each key must have only one date."""
        with ScratchScope() as scratch:
            updates = scratch.store(df).rows
            self.rewrite(
                self.days_of(updates),
                lambda target: target.join(
                    updates, list(keys), "left_anti"
                ).unionByName(updates),
            )

    def append(self, df: DataFrame) -> None:
        """Append ``df`` to the table as new files."""
        self._finish_swap()
        df.write.partitionBy(self.date_column).parquet(self.folder, mode="append")

    def rewrite(
        self, days: Collection[int | None], transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the partitions for ``days`` by applying ``transform`` to their rows.

        Swapping a partition's files is not atomic, so the new rows are first staged inside the
        table directory. If the swap is interrupted, :meth:`read` uses the staged rows, and the
        next write completes the swap.
        """
        self._finish_swap()
        if not days:
            return
        staging_name = f"_staged-{uuid.uuid4().hex}"
        # Rebalance to avoid small files while still splitting very large partitions.
        transformed_df = transform(self.read(days)).hint("rebalance", self.date_column)
        transformed_df.write.parquet(f"{self.folder}/{staging_name}/rows")
        swap = {"staged": staging_name, "days": list(days)}
        files.write_text_file(self.spark, self._note_path, json.dumps(swap))
        self._finish_swap()
        fs, staging_path = files.get_hadoop_fs_and_path(
            self.spark, f"{self.folder}/{staging_name}"
        )
        fs.delete(staging_path, True)

    def _finish_swap(self) -> None:
        if not (swap := self._unfinished_swap()):
            return
        staged_df = self._read_staged(swap["staged"])
        self._overwrite_dates(staged_df)
        for day in set(swap["days"]) - set(self.days_of(staged_df)):
            partition = (
                files.NULL_PARTITION
                if day is None
                else date(1970, 1, 1) + timedelta(day)
            )
            empty_df = staged_df.drop(self.date_column).limit(0)
            empty_df.write.parquet(
                f"{self.folder}/{self.date_column}={partition}", mode="overwrite"
            )
        files.write_text_file(self.spark, self._note_path, "")

    def _overwrite_dates(self, df: DataFrame) -> None:
        writer = df.write.partitionBy(self.date_column)
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.folder, mode="overwrite"
        )

    def _unfinished_swap(self) -> dict:
        return json.loads(files.read_text_file(self.spark, self._note_path) or "{}")

    def _read_staged(self, staging_name: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            f"{self.folder}/{staging_name}/rows"
        )

    def _is_on(self, days: Collection[int | None]) -> Column:
        epoch_day = F.unix_date(self.date_column)
        is_in_days = epoch_day.isin([day for day in days if day is not None])
        return F.when(epoch_day.isNull(), None in days).otherwise(is_in_days)

    @property
    def _note_path(self) -> str:
        return f"{self.folder}/_unfinished_swap"
