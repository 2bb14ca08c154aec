"""Group consecutive rows with the same key without a shuffle."""

import sys
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, StructField, StructType

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def nest_runs(df: DataFrame, key: str, columns: Sequence[str], name: str) -> DataFrame:
    """Collect ``columns`` into one array of structs per consecutive run of an integer ``key``.

    Rows where ``columns[0]`` is null are excluded from the array. Other columns are taken from the
    run's first row. Built-in aggregates would shuffle, as Spark cannot be told keys are contiguous.
    """
    array_field = StructField(name, ArrayType(df.select(*columns).schema))
    schema = StructType([*df.drop(key, *columns).schema, array_field])
    return df.mapInArrow(
        partial(_nest_batches, key=key, columns=columns, name=name), schema
    )


def _nest_batches(
    batches: Iterator[pa.RecordBatch], key: str, columns: Sequence[str], name: str
) -> Iterator[pa.RecordBatch]:
    def nest_batch(batch: pa.RecordBatch, run_starts: np.ndarray) -> pa.RecordBatch:
        is_not_null = batch[columns[0]].is_valid()
        offsets = np.append(0, np.cumsum(is_not_null))[
            np.append(run_starts, len(batch))
        ]
        entries = batch.select(columns).filter(is_not_null).to_struct_array()
        lists = pa.ListArray.from_arrays(offsets.astype(np.int32), entries)
        return (
            batch.drop_columns([key, *columns])
            .take(run_starts)
            .append_column(name, lists)
        )

    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        run_starts = np.flatnonzero(np.append(True, np.diff(batch[key].to_numpy())))
        yield nest_batch(batch[: run_starts[-1]], run_starts[:-1])
        pending = [batch[run_starts[-1] :]]
    for batch in pending:
        yield nest_batch(batch, np.zeros(1, int))
