"""Simulate the effect of a watermark on recorded deliveries, in batch.

After each delivery the watermark is the latest drop-off time so far minus the delay. Windows that
end at or before it close, and rows that arrive for them in later deliveries are dropped.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.clock import MINUTE, window_index, window_start
from tripflow.functions.trips import EVENT_TIME
from tripflow.operators.settings import expand_parameter_grid, fill_missing_combinations
from tripflow.storage.workspace import materialize


def delivery_counts(df: DataFrame, width: int) -> DataFrame:
    """Materialize ``row_count`` and ``latest`` drop-off (epoch seconds) per delivery and window."""
    counts = (
        df.filter(F.isnotnull(EVENT_TIME))
        .groupBy("delivery_no", window_start(EVENT_TIME, width).alias("window_start"))
        .agg(
            F.count("*").alias("row_count"),
            F.max(F.unix_seconds(EVENT_TIME)).alias("latest"),
        )
    )
    return materialize(counts)


def delivery_clocks(counts: DataFrame) -> DataFrame:
    """Return each delivery with the maximum event time before it and overall, in epoch seconds."""
    delivery_order = Window.orderBy("delivery_no")
    preceding_frame = delivery_order.rowsBetween(Window.unboundedPreceding, -1)
    full_frame = delivery_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        counts.groupBy("delivery_no")
        .agg(F.max("latest").alias("latest"))
        .select(
            "delivery_no",
            F.max("latest").over(preceding_frame).alias("clock_before"),
            F.max("latest").over(full_frame).alias("final_clock"),
        )
    )


def is_window_closed(
    time_col: str, max_time_col: str, width: Column | int, delay: Column | int
) -> Column:
    """Check whether watermark ``max_time_col - delay`` (seconds) closes ``time_col``'s window."""
    window_end = (window_index(time_col, width) + 1) * width
    return (window_end <= F.col(max_time_col) - delay).eqNullSafe(True)


def sweep_watermark_delays(
    df: DataFrame, window_minutes: Sequence[int], delay_minutes: Sequence[int]
) -> DataFrame:
    """Count the rows a stream would drop, emit and keep in state, per window width and delay."""
    counts = delivery_counts(df, math.gcd(*window_minutes) * MINUTE)
    param_grid = {"window_minutes": window_minutes, "delay_minutes": delay_minutes}
    width, delay = (F.col(name) * MINUTE for name in param_grid)
    dropped = is_window_closed("window_start", "clock_before", width, delay)
    closed = is_window_closed("window_start", "final_clock", width, delay)
    outcomes = {
        "dropped_count": dropped,
        "emitted_count": closed & ~dropped,
        "held_count": ~closed,
    }
    totals = (
        expand_parameter_grid(
            counts.join(delivery_clocks(counts), "delivery_no"), param_grid
        )
        .groupBy(*param_grid)
        .agg(
            *(
                F.sum(F.when(condition, F.col("row_count"))).alias(name)
                for name, condition in outcomes.items()
            )
        )
    )
    return fill_missing_combinations(totals, param_grid)
