"""Detect anomalous trips by scoring their deviation from similar trips.

A long trip or a high fare is not anomalous by itself, but a high fare for a short trip is. Each
signal is therefore compared within a peer group, using statistics that are robust to outliers.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.clock import MINUTE, hour_of_day
from tripflow.functions.geometry import is_valid, distance_m
from tripflow.functions.trips import dropoff_point, duration_seconds, pickup_point
from tripflow.operators.stages import break_codegen_stage
from tripflow.storage.workspace import materialize

SIGNALS = ("route", "distance", "duration", "fare", "total")

# Peer groups are keyed by two attributes of at most this cardinality, bounding the baseline table.
_ATTRIBUTE_CARDINALITY = 32
_GLOBAL_PEER_GROUP = -1
_HISTOGRAM_STEP = 0.02
_MIN_PEERS = 30
_MIN_SPREAD = 0.1
# The distance between the 5th and the 95th percentile of a standard normal distribution.
_NORMAL_RANGE = 3.29


def with_signals(trips: DataFrame) -> DataFrame:
    """Return ``trip_id`` with each log-scaled signal and its peer group id, ``<signal>_peers``."""
    pickup, dropoff = pickup_point(), dropoff_point()
    raw_signals = {
        "route": F.when(
            is_valid(pickup) & is_valid(dropoff), distance_m(pickup, dropoff) / 1000
        ),
        "distance": F.col("trip_distance"),
        "duration": duration_seconds() / MINUTE,
        "fare": F.col("fare_amount"),
        "total": F.col("total_amount"),
    }
    scaled_df = trips.withColumns(raw_signals).withColumns(
        {
            name: F.when(F.abs(name) < math.inf, F.signum(name) * F.log1p(F.abs(name)))
            for name in SIGNALS
        }
    )
    pickup_cell = (
        F.pmod(F.floor(coord * 16), _ATTRIBUTE_CARDINALITY) for coord in pickup
    )
    peer_attributes = {
        "route": tuple(pickup_cell),
        "distance": (F.col("route") * 8, F.lit(0)),
        "duration": (F.col("distance") * 8, hour_of_day("pickup_datetime") / 6),
        "fare": (F.col("distance") * 8, F.col("rate_code_id")),
        "total": (F.col("fare") * 6, F.col("payment_type")),
    }
    peer_group_cols = (
        (
            _encode_attribute(first) * _ATTRIBUTE_CARDINALITY
            + _encode_attribute(second)
        ).alias(f"{name}_peers")
        for name, (first, second) in peer_attributes.items()
    )
    return break_codegen_stage(scaled_df.select("trip_id", *SIGNALS, *peer_group_cols))


def fit_baselines(signals: DataFrame) -> DataFrame:
    """Compute each signal's ``median`` and ``spread``, globally and per large enough peer group."""
    binned_signals = F.array(
        *(
            F.struct(
                F.lit(signal_no).alias("signal_no"),
                F.col(f"{name}_peers").alias("peers"),
                F.rint(F.col(name) / _HISTOGRAM_STEP).cast("int").alias("step"),
            )
            for signal_no, name in enumerate(SIGNALS)
        )
    )
    p05, median, p95 = (F.col("steps")[i] * _HISTOGRAM_STEP for i in range(3))
    return (
        signals.select(F.inline(binned_signals))
        .filter("step IS NOT NULL")
        .groupBy("signal_no", "peers", "step")
        .count()
        .withColumn("peers", F.explode(F.array("peers", F.lit(_GLOBAL_PEER_GROUP))))
        .groupBy("signal_no", "peers")
        .agg(
            F.percentile("step", [0.05, 0.5, 0.95], F.col("count")).alias("steps"),
            F.sum("count").alias("count"),
        )
        .filter((F.col("count") >= _MIN_PEERS) | (F.col("peers") == _GLOBAL_PEER_GROUP))
        .select(
            "signal_no",
            "peers",
            median.alias("median"),
            F.greatest((p95 - p05) / _NORMAL_RANGE, F.lit(_MIN_SPREAD)).alias("spread"),
        )
    )


def score_anomalies(
    signals: DataFrame, baselines: DataFrame, threshold: float = 6
) -> DataFrame:
    """Score each trip from the robust z-scores of its signals within their peer groups.

    ``anomaly_score`` is the Euclidean norm of the z-scores, and ``oddest_signal`` is the signal
    with the largest absolute z-score. A signal that cannot be computed is null and contributes 0.
    """
    baselines = materialize(baselines)
    global_baselines = {
        row.signal_no: row
        for row in baselines.filter(F.col("peers") == _GLOBAL_PEER_GROUP).collect()
    }
    scored_df = signals
    for signal_no, name in enumerate(SIGNALS):
        signal_baselines_df = F.broadcast(
            baselines.filter(F.col("signal_no") == signal_no)
        )
        median, spread = (
            F.coalesce(
                field,
                F.lit(
                    global_baselines[signal_no][field]
                    if signal_no in global_baselines
                    else None
                ),
            )
            for field in ("median", "spread")
        )
        scored_df = scored_df.join(
            signal_baselines_df, F.col(f"{name}_peers") == F.col("peers"), "left"
        ).select(
            *scored_df.columns,
            ((F.col(name) - median) / spread).alias(f"{name}_deviation"),
        )

    deviation_cols = [f"{name}_deviation" for name in SIGNALS]
    score = F.sqrt(
        sum(F.coalesce(F.col(name) ** 2, F.lit(0.0)) for name in deviation_cols)
    )
    max_deviation = F.greatest(*map(F.abs, deviation_cols))
    top_signals = (
        F.when(F.abs(f"{name}_deviation") == F.col("largest"), name) for name in SIGNALS
    )
    return scored_df.withColumns(
        {"anomaly_score": score, "largest": max_deviation}
    ).select(
        "trip_id",
        "anomaly_score",
        (F.col("anomaly_score") >= threshold).alias("is_anomaly"),
        F.coalesce(*top_signals).alias("oddest_signal"),
        *deviation_cols,
    )


def _encode_attribute(value: Column) -> Column:
    """Floor a value and clamp it to ``[0, _ATTRIBUTE_CARDINALITY - 1]``. Null maps to 0."""
    return F.least(
        F.greatest(F.floor(value), F.lit(0)), F.lit(_ATTRIBUTE_CARDINALITY - 1)
    )
