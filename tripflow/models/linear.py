"""Fit MLlib's linear models on grouped rows, and apply them as plain column expressions."""

from collections.abc import Iterable

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.storage.workspace import materialize_with_metrics


def build_training_table(groups: DataFrame, features: Column) -> DataFrame | None:
    """Return ``features``, ``label`` and ``weight`` in MLlib format, or None for empty input.

    ``groups`` has one row per combination of binned features, so a few thousand at most. Sorting
    them in a single partition makes the fit bit-for-bit reproducible.
    """
    rows = groups.select(
        features.cast("array<double>").alias("features"), "label", "weight"
    )
    sorted_rows = rows.repartition(1).sortWithinPartitions("features", "label")
    table, metrics = materialize_with_metrics(sorted_rows, count=F.count("*"))
    return (
        table.withColumn("features", array_to_vector("features"))
        if metrics["count"]
        else None
    )


def weighted_sum(features: Iterable[Column], weights: Iterable[float]) -> Column:
    """Return the dot product of the feature columns and fitted weights."""
    return sum(
        (feature * float(weight) for feature, weight in zip(features, weights)),
        F.lit(0.0),
    )
