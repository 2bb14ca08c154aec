"""Materialized intermediate tables with size statistics, and a scope that cleans them up."""

from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from tripflow.session import session_settings
from tripflow.storage.files import get_hadoop_fs_and_path
from tripflow.storage.workspace import make_unique_dir_path

_SLOT_BYTES = 8
_WRITE_CONF = {
    # A materialized table is never recomputed, so its shuffle files can be deleted immediately.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Arrow batches are off-heap in both the JVM and Python, and long strings would inflate them.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


@dataclass(frozen=True, eq=False)
class MaterializedTable:
    """A DataFrame written to shared storage, with its row count and in-memory column sizes."""

    rows: DataFrame
    count: int
    column_bytes: dict[str, int]
    measures: dict

    @property
    def size(self) -> int:
        """Estimated in-memory size of the table in bytes."""
        return sum(self.column_bytes.values()) + _SLOT_BYTES * self.count

    def select(self, *columns: str, **aliases: str) -> Self:
        """Select a subset of columns. Pass ``new="old"`` to select and rename a column."""
        column_mapping = {name: name for name in columns} | aliases
        selected_df = self.rows.select(
            *(F.col(old).alias(new) for new, old in column_mapping.items())
        )
        sizes = {new: self.column_bytes[old] for new, old in column_mapping.items()}
        return replace(self, rows=selected_df, column_bytes=sizes)

    def broadcast_up_to(self, max_bytes: int) -> DataFrame:
        """Return the DataFrame, with a broadcast hint if its size is at most ``max_bytes``."""
        return F.broadcast(self.rows) if self.size <= max_bytes else self.rows


def store(rows: DataFrame, /, **metrics: Column) -> MaterializedTable:
    """Materialize ``rows`` to a table that survives executor loss, collecting metrics on write.

    The table lasts as long as the application's checkpoint directory, so results can depend on it.
    """
    return _write_with_metrics(
        rows, make_unique_dir_path(rows.sparkSession, "rows"), metrics
    )


class ScratchScope:
    """Context manager for a job's internal temporary tables, which are deleted on exit."""

    def __init__(self) -> None:
        self._folders: dict[MaterializedTable, str] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.free(*self._folders)

    def store(self, rows: DataFrame, /, **metrics: Column) -> MaterializedTable:
        """Materialize ``rows`` like :func:`store`, but keep the table only until it is freed."""
        folder = make_unique_dir_path(rows.sparkSession, "scratch")
        table = _write_with_metrics(rows, folder, metrics)
        self._folders[table] = folder
        return table

    def free(self, *tables: MaterializedTable) -> None:
        """Delete tables created by this scope without waiting for it to exit."""
        for table in tables:
            fs, hadoop_path = get_hadoop_fs_and_path(
                table.rows.sparkSession, self._folders.pop(table)
            )
            fs.delete(hadoop_path, True)


def _write_with_metrics(
    rows: DataFrame, folder: str, metrics: dict[str, Column]
) -> MaterializedTable:
    spark = rows.sparkSession
    quoted_columns = (F.col(f"`{name.replace('`', '``')}`") for name in rows.columns)
    sizes = {
        f.name: _estimate_size_bytes(column, f.dataType)
        for column, f in zip(quoted_columns, rows.schema)
    }
    variable_sizes = {
        name: size for name, size in sizes.items() if isinstance(size, Column)
    }
    observation = Observation()
    observed_df = rows.observe(
        observation,
        F.count("*").alias("row_count"),
        *(
            F.sum(size).alias(f"bytes of {name}")
            for name, size in variable_sizes.items()
        ),
        *(metric.alias(name) for name, metric in metrics.items()),
    )
    with session_settings(spark, _WRITE_CONF):
        observed_df.write.parquet(folder)
    metric_values = dict(observation.get)
    materialized_df = spark.read.schema(rows.schema).parquet(folder)
    row_count = metric_values.pop("row_count")
    column_bytes = {
        name: (
            (metric_values.pop(f"bytes of {name}") or 0)
            if name in variable_sizes
            else size * row_count
        )
        for name, size in sizes.items()
    }
    return MaterializedTable(materialized_df, row_count, column_bytes, metric_values)


def _estimate_size_bytes(column: Column, data_type: DataType) -> Column | int:
    """Estimate a value's size in bytes in Spark's internal row format."""
    if isinstance(data_type, StringType | BinaryType):
        return (
            F.coalesce(F.octet_length(column).cast("long"), F.lit(0)) + 2 * _SLOT_BYTES
        )
    if isinstance(data_type, StructType):
        return sum(
            (_estimate_size_bytes(column[f.name], f.dataType) for f in data_type),
            2 * _SLOT_BYTES,
        )
    if isinstance(data_type, ArrayType):
        header_bytes = F.lit(3 * _SLOT_BYTES).cast("long")
        if isinstance(
            element_bytes := _estimate_size_bytes(column[0], data_type.elementType), int
        ):
            return (
                header_bytes
                + F.coalesce(F.array_size(column), F.lit(0)).cast("long")
                * element_bytes
            )
        total_bytes = F.aggregate(
            column,
            header_bytes,
            lambda acc, x: acc + _estimate_size_bytes(x, data_type.elementType),
        )
        return F.coalesce(total_bytes, header_bytes)
    return _SLOT_BYTES
