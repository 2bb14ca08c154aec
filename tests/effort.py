"""Measure input and shuffle row counts using Spark's task metrics."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def effort(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter, populated on exit with the block's ``rows_read`` and ``rows_shuffled``."""
    metrics = Counter()
    baseline_stage_id = next(
        (stage.stageId() for stage in _stages_newest_first(spark)), -1
    )
    yield metrics
    for stage in _stages_newest_first(spark):
        if stage.stageId() <= baseline_stage_id:
            break
        metrics.update(
            rows_read=stage.inputRecords(), rows_shuffled=stage.shuffleWriteRecords()
        )


def _stages_newest_first(spark: SparkSession) -> Iterator:
    jvm_context = spark.sparkContext._jsc.sc()
    gateway = spark.sparkContext._gateway
    jvm_context.listenerBus().waitUntilEmpty()
    empty_quantiles = gateway.new_array(gateway.jvm.double, 0)
    stages = (
        jvm_context.statusStore()
        .stageList(None, False, False, empty_quantiles, [])
        .iterator()
    )
    while stages.hasNext():
        yield stages.next()
