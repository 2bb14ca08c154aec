"""Intermediate data, kept in the shared folder that ``spark.checkpoint.dir`` names.

That folder outlives any executor, so whatever is put there survives their loss.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tripflow.storage.files import get_hadoop_fs_and_path

_scope_materialized_dfs: ContextVar[list[DataFrame]] = ContextVar("made_in_scope")
_storage_dir_by_df: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if configured_dir is None and not is_local(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tripflow-"))
    return sc.getCheckpointDir()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def make_unique_dir_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def freeing_intermediates() -> Iterator[None]:
    """Delete all data materialized in the block on exit. It must not be read afterwards."""
    token = _scope_materialized_dfs.set([])
    try:
        yield
    finally:
        free(*_scope_materialized_dfs.get())
        _scope_materialized_dfs.reset(token)


def free(*dfs: DataFrame | None) -> None:
    """Delete the files backing DataFrames materialized by this module, ignoring any others."""
    for df in dfs:
        if df in _storage_dir_by_df:
            fs, hadoop_path = get_hadoop_fs_and_path(
                df.sparkSession, _storage_dir_by_df.pop(df)
            )
            fs.delete(hadoop_path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to reliable storage, truncating the lineage."""
    get_checkpoint_dir(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    return _register_for_cleanup(
        checkpointed_df,
        checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get(),
    )


def materialize_as_table(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet. Use instead of :func:`materialize` for iterative self-joins.

    Spark knows a table's actual size, whereas a checkpoint inherits its source plan's estimate.
    Each self-join squares that estimate, until planning takes longer than execution.
    """
    folder = make_unique_dir_path(rows.sparkSession, "rows")
    rows.write.parquet(folder)
    return _register_for_cleanup(
        rows.sparkSession.read.schema(rows.schema).parquet(folder), folder
    )


def materialize_with_metrics(
    rows: DataFrame,
    materialize_fn: Callable[[DataFrame], DataFrame] = materialize,
    /,
    **metrics: Column,
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` with ``materialize_fn``, collecting ``metrics`` in the same pass."""
    observation = Observation()
    metric_exprs = (metric.alias(name) for name, metric in metrics.items())
    return materialize_fn(rows.observe(observation, *metric_exprs)), observation.get


def _register_for_cleanup(rows: DataFrame, folder: str) -> DataFrame:
    _storage_dir_by_df[rows] = folder
    _scope_materialized_dfs.get([]).append(rows)
    return rows
