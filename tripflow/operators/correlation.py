"""Compute lead-lag correlations between zones' hourly arrival counts."""

import math
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.clock import HOUR, Period, window_index

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SCHEMA = "leader_zone_id bigint, follower_zone_id bigint, correlation double"


def lead_lag_correlations(
    hourly_counts: DataFrame,
    period: Period,
    zone_count: int,
    min_correlation: float = 0.5,
    lag_hours: int = 1,
    zones_per_block: int = 128,
) -> DataFrame:
    """Return (leader, follower) zone pairs whose hourly counts correlate at a lag of ``lag_hours``.

    Uses block matrix multiplication. The ``zone_count`` zones are hashed into blocks, and each
    task multiplies a block of leader series by a block of follower series. Only pairs that meet
    ``min_correlation`` are emitted. Constant series are excluded, as their correlation is undefined.
    """
    hours = period.window_numbers(HOUR)
    block_count = max(1, math.ceil(zone_count / zones_per_block))
    zone_block = F.pmod(F.xxhash64("zone_id"), block_count)
    other_block = F.col("other_block")
    is_leader = F.col("leads")

    def correlate(table: pa.Table) -> pa.Table:
        return _correlate_blocks(table, len(hours), lag_hours, min_correlation)

    return (
        hourly_counts.filter(period.holds("window_start"))
        .withColumn("leads", F.explode(F.lit([True, False])))
        .withColumn(
            "other_block", F.explode(F.sequence(F.lit(0), F.lit(block_count - 1)))
        )
        .select(
            F.when(is_leader, zone_block).otherwise(other_block).alias("leader_block"),
            F.when(is_leader, other_block)
            .otherwise(zone_block)
            .alias("follower_block"),
            "leads",
            "zone_id",
            (window_index("window_start", HOUR) - hours.start).alias("hour"),
            "arrival_count",
        )
        .groupBy("leader_block", "follower_block")
        .applyInArrow(correlate, _SCHEMA)
    )


def _correlate_blocks(
    table: pa.Table, hour_count: int, lag: int, threshold: float
) -> pa.Table:
    length = hour_count - lag
    leader_ids, leaders = _centred_series(table, True, hour_count, slice(0, length))
    follower_ids, followers = _centred_series(
        table, False, hour_count, slice(lag, hour_count)
    )
    scale = np.sqrt(np.outer((leaders**2).sum(1), (followers**2).sum(1)))
    correlation = leaders @ followers.T / np.where(scale > 0, scale, np.nan)
    leader_idx, follower_idx = np.nonzero(
        (correlation >= threshold) & (leader_ids[:, None] != follower_ids)
    )
    return pa.table(
        {
            "leader_zone_id": leader_ids[leader_idx],
            "follower_zone_id": follower_ids[follower_idx],
            "correlation": correlation[leader_idx, follower_idx],
        }
    )


def _centred_series(
    table: pa.Table, is_leader: bool, hour_count: int, hour_slice: slice
) -> tuple[np.ndarray, np.ndarray]:
    """Return leader or follower zone IDs and mean-centred series, scaled to stay integer-valued."""
    filtered = table.filter(table["leads"].to_numpy() == is_leader)
    zone_ids, row_idx = np.unique(filtered["zone_id"].to_numpy(), return_inverse=True)
    counts = np.zeros((len(zone_ids), hour_count))
    counts[row_idx, filtered["hour"].to_numpy()] = filtered["arrival_count"].to_numpy()
    counts = counts[:, hour_slice]
    return zone_ids, counts * counts.shape[1] - counts.sum(1, keepdims=True)
